"""Find credentials in texts by pattern and by character statistics.

Three patterns name the usual forms: a value assigned to a telling name, an
access key, a long hexadecimal run. Other random-looking strings are found by
two first-order Markov models of characters, one of random strings and one of
ordinary identifiers: a string whose log-likelihood ratio favours the first is
reported as ``markov``. Both models are counts of character pairs over all
documents. The patterns label the samples: values they find are the random
strings, all other long tokens, with digits or without, the ordinary ones.

Everything is column expressions. Spans count code points, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.fingerprints import let

#: Kind, pattern, group that must have a least length, and that length.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: What the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: What the model of ordinary strings learns from, outside the patterns' spans.
ORDINARY = r"[A-Za-z0-9+/_=-]{8,}"
#: Log-likelihood ratio per character above which a token counts as random.
RATIO = 0.5
#: Weight of a character's expected frequency beside its frequency after another one.
BACKOFF = 16.0
#: Number of characters a token can hold.
ALPHABET = 66

_OPEN, _SHUT, _PLAIN, _MASK = "\x01", "\x02", "\x03", "\x04"
_SPAN = "array<struct<start:int,end:int,text:string>>"
#: Matches whose positions are added up in one go.
BLOCK = 64


def _parts(text: Column, pattern: str) -> Column:
    """``text`` cut before every match of ``pattern``; in all parts but the first, ``_SHUT`` ends the match.

    The text's own control characters of that kind are replaced first, which moves nothing.
    """
    own = F.translate(text, _OPEN + _SHUT, _PLAIN * 2)
    return F.split(F.regexp_replace(own, pattern, f"{_OPEN}$0{_SHUT}"), _OPEN)


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: start, end and text of each.

    The lengths of the parts between matches give the positions. They are added
    up within blocks of matches, whose own starts are added up before, so that the
    work stays in proportion to the text however many matches it has.
    """
    step = lambda found, part: let(F.instr(part, _SHUT) - 1, lambda n: F.struct(
        (found["at"] + F.char_length(part) - 1).alias("at"),
        F.concat(found["spans"], F.array(F.struct(
            found["at"].alias("start"), (found["at"] + n).alias("end"), F.substring(part, F.lit(1), n).alias("text")))).alias("spans")))
    within = lambda block, at: F.aggregate(
        block, F.struct(at.alias("at"), F.array().cast(_SPAN).alias("spans")), step)["spans"]
    length = lambda block: F.aggregate(block, F.lit(0), lambda n, part: n + F.char_length(part) - 1)
    starts = lambda blocks, first: F.aggregate(
        blocks, F.array(first), lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + length(block))))
    blocks = lambda p: F.transform(
        F.sequence(F.lit(2), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, F.lit(BLOCK)))
    walk = lambda p: let(blocks(p), lambda cut: F.flatten(F.zip_with(
        cut, F.slice(starts(cut, F.char_length(p[0])), F.lit(1), F.size(cut)), within)))
    return F.when(F.rlike(text, F.lit(pattern)), let(_parts(text, pattern), walk)).otherwise(F.array().cast(_SPAN))


def _group(pattern: str, group: int) -> Callable[[Column], Column]:
    return lambda s: F.regexp_extract(s["text"], pattern, group)


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda s: F.char_length(_group(pattern, group)(s)) >= least


def pattern_spans(text: Column) -> list[Column]:
    """Spans of each entry of ``PATTERNS``; matches that are too short are dropped."""
    return [F.filter(spans(text, pattern), _long_enough(pattern, group, least)) for _, pattern, group, least in PATTERNS]


def with_patterns(docs: DataFrame) -> DataFrame:
    """Add a column of spans for every pattern, named by its kind; null texts count as empty.

    Columns of ``docs`` that have such a name are replaced. A table without rows gives none.
    """
    kinds = [kind for kind, *_ in PATTERNS]
    text = F.coalesce("text", F.lit(""))
    return docs.drop(*kinds).select("*", *[s.alias(kind) for kind, s in zip(kinds, pattern_spans(text))])


def _covered(text: Column, pattern: str, group: int, least: int) -> Column:
    """``text`` with ``_MASK`` in place of every character in a match that is long enough."""
    def cover(part: Column, i: Column) -> Column:
        match, rest = F.substring_index(part, _SHUT, 1), F.substring_index(part, _SHUT, -1)
        long = F.char_length(F.regexp_extract(match, pattern, group)) >= least
        return F.when(i == 0, part).otherwise(
            F.concat(F.when(long, F.repeat(F.lit(_MASK), F.char_length(match))).otherwise(match), rest))
    return F.array_join(F.transform(_parts(text, pattern), cover), "")


def masked(text: Column) -> Column:
    """``text`` with ``_MASK`` in place of every character in a span of a pattern.

    Needs the columns of ``with_patterns``; a pattern without spans costs nothing.
    """
    text = F.translate(text, _MASK, _PLAIN)
    for kind, pattern, group, least in PATTERNS:
        text = let(text, lambda t: F.when(F.size(kind) > 0, _covered(t, pattern, group, least)).otherwise(t))
    return text


def pair_codes(token: Column) -> Column:
    """Codes of neighbouring ASCII characters, 128 times the first plus the second."""
    return F.transform(F.sequence(F.lit(1), F.char_length(token) - 1),
                       lambda i: F.ascii(F.substring(token, i, F.lit(1))) * 128 + F.ascii(F.substring(token, i + 1, F.lit(1))))


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random strings over identifiers.

    ``docs`` has the columns of ``with_patterns``. Random strings are the values in
    the found spans, without the names they are assigned to; identifiers are all runs
    of eight or more token characters outside the spans. Pairs are counted over all
    documents; the counts, at most one per pair and class, reach the driver.
    """
    kinds = [F.col(kind) for kind, *_ in PATTERNS]
    random = F.concat(*[F.transform(kind, _group(pattern, group)) for kind, (_, pattern, group, _) in zip(kinds, PATTERNS)])
    plain = F.regexp_extract_all(F.translate(masked(F.coalesce("text", F.lit(""))), _MASK, " "), F.lit(ORDINARY), F.lit(0))
    sampled = docs.select(F.inline(F.concat(
        F.transform(random, lambda s: F.struct(F.lit(1).alias("random"), s.alias("token"))),
        F.transform(plain, lambda s: F.struct(F.lit(0).alias("random"), s.alias("token"))))))
    # Most identifiers repeat: count them before they are cut into pairs.
    counted = sampled.groupBy("random", "token").count()
    rows = (counted.where(F.char_length("token") > 1).select("random", "count", F.explode(pair_codes(F.col("token"))).alias("pair"))
            .groupBy("random", "pair").agg(F.sum("count").alias("n")).collect())
    counts = [{}, {}]
    for r in rows:
        # One ordinary sighting is left out: it may be the very string to be judged.
        counts[r.random][r.pair] = r.n if r.random else r.n - 1
    logs = []
    for random_class, known in enumerate(counts):
        # A pair seldom seen after its first character falls back on how common the second
        # is. In random strings all are expected alike, also those no sample happens to hold.
        first, second = [0.0] * 128, [0.5] * 128
        for pair, n in known.items():
            first[pair // 128] += n
            second[pair % 128] += n
        total = sum(second)
        expected = [1 / ALPHABET] * 128 if random_class else [n / total for n in second]
        logs.append([math.log((known.get(p, 0) + BACKOFF * expected[p % 128]) / (first[p // 128] + BACKOFF))
                     for p in range(128 * 128)])
    # Separators join the parts of any identifier: pairs with one speak for neither class.
    told = [chr(c).isalnum() for c in range(128)]
    return [a - b if told[p // 128] and told[p % 128] else 0.0 for p, (a, b) in enumerate(zip(logs[1], logs[0]))]


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``markov``: long tokens outside the patterns' spans that look random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # folds into one constant
    ratio = lambda token: F.aggregate(pair_codes(token), F.lit(0.0), lambda a, p: a + table[p]) / (F.char_length(token) - 1)
    # Masked characters count as part of a token, so that one which touches a span is left out whole.
    tokens = let(masked(F.coalesce("text", F.lit(""))), lambda text: spans(text, TOKEN.replace("[", "[" + _MASK)))
    return docs.withColumn("markov", F.filter(
        tokens, lambda s: ~F.contains(s["text"], F.lit(_MASK)) & (ratio(s["text"]) > RATIO)))


def _named(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                              F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text"))


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``, joined by commas."""
    named = F.concat(*[F.transform(F.col(kind), _named(rank, kind)) for rank, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(named), lambda s: s["text"]), ",")
