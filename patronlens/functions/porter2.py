"""English (Porter2) stemmer, written from the published Snowball algorithm.

It is a small per-word helper: the review jobs apply it to the distinct
vocabulary of a corpus, never to every token occurrence.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words with a fixed stem, checked before any rule applies.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left as they are once step 1a has run.
AFTER_STEP_1A = frozenset(["inning", "outing", "canning", "herring", "earring",
                           "proceed", "exceed", "succeed"])
# Prefixes after which region R1 starts.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP_2 = [
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
]
STEP_3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
]
STEP_4 = ["ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
          "iti", "ous", "ive", "ize", "ion", "al", "er", "ic"]


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in VOWELS


def _region_after(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(max(start, 1), len(word)):
        if not _is_vowel(word, i) and _is_vowel(word, i - 1):
            return i + 1
    return len(word)


def _regions(word: str) -> tuple[int, int]:
    r1 = None
    for prefix in R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    if r1 is None:
        r1 = _region_after(word, 0)
    # R2 is the same search inside R1: the vowel must also lie in R1.
    r2 = len(word)
    for i in range(r1 + 1, len(word)):
        if not _is_vowel(word, i) and _is_vowel(word, i - 1):
            r2 = i + 1
            break
    return r1, r2


def _short_syllable_at_end(word: str) -> bool:
    """The word (or word part) ends in a short syllable."""
    n = len(word)
    if n >= 3:
        return (not _is_vowel(word, n - 3) and _is_vowel(word, n - 2)
                and not _is_vowel(word, n - 1) and word[n - 1] not in "wxY")
    return n == 2 and _is_vowel(word, 0) and not _is_vowel(word, 1)


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        key = s[0] if isinstance(s, tuple) else s
        if word.endswith(key) and (best is None or len(key) > len(best)):
            best = key
    return best


def stem(word: str) -> str:
    """Stem one lower-case word."""
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if w.endswith(suffix):
            w = w[: -len(suffix)]
            break

    # Step 1a.
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-2] if len(w) > 4 else w[:-1]
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if any(c in VOWELS for c in w[:-2]):
            w = w[:-1]
    if w in AFTER_STEP_1A:
        return w

    # Step 1b.
    suffix = _longest(w, ["eedly", "ingly", "edly", "eed", "ing", "ed"])
    if suffix in ("eed", "eedly"):
        if len(w) - len(suffix) >= r1:
            w = w[: -len(suffix)] + "ee"
    elif suffix is not None:
        base = w[: -len(suffix)]
        if any(c in VOWELS for c in base):
            w = base
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(DOUBLES):
                w = w[:-1]
            elif r1 == len(w) and _short_syllable_at_end(w):
                w += "e"

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in VOWELS:
        w = w[:-1] + "i"

    # Step 2.
    suffix = _longest(w, STEP_2)
    if suffix is not None and len(w) - len(suffix) >= r1:
        repl = dict(STEP_2)[suffix]
        base = w[: -len(suffix)]
        if suffix == "ogi":
            if base.endswith("l"):
                w = base + repl
        elif suffix == "li":
            if base and base[-1] in LI_ENDINGS:
                w = base
        else:
            w = base + repl

    # Step 3.
    suffix = _longest(w, STEP_3)
    if suffix is not None and len(w) - len(suffix) >= r1:
        if suffix == "ative":
            if len(w) - len(suffix) >= r2:
                w = w[: -len(suffix)]
        else:
            w = w[: -len(suffix)] + dict(STEP_3)[suffix]

    # Step 4.
    suffix = _longest(w, STEP_4)
    if suffix is not None and len(w) - len(suffix) >= r2:
        base = w[: -len(suffix)]
        if suffix == "ion":
            if base.endswith(("s", "t")):
                w = base
        else:
            w = base

    # Step 5.
    if w.endswith("e"):
        base = w[:-1]
        if len(base) >= r2 or (len(base) >= r1 and not _short_syllable_at_end(base)):
            w = base
    elif w.endswith("l"):
        if len(w) - 1 >= r2 and w[-2:-1] == "l":
            w = w[:-1]

    return w.replace("Y", "y")
