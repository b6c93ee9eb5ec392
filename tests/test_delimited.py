"""Separator guessing and previews on small extracts written here."""

import os
import tempfile

from patronlens.sources import delimited


def _write(lines):
    folder = tempfile.mkdtemp(prefix="patronlens-extract-")
    # A tab-separated extract named .csv, as such extracts often are.
    path = os.path.join(folder, "transactions.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_tab_separated_file_named_csv(spark):
    rows = [f"{1000 + i}\t2018071{i % 10}\t{i}.5" for i in range(25)]
    path = _write(["custKey\tdtKey\tgross"] + rows)
    assert delimited.guess_separator(spark, path) == "\t"
    got = delimited.preview(spark, path)
    assert got.columns == ["custKey", "dtKey", "gross"]
    assert got.count() == 10


def test_comma_wins_over_a_lone_semicolon_and_short_files(spark):
    path = _write(["CUSTID,CART_TOTAL,NOTE", "1,2.5,a;b"])
    assert delimited.guess_separator(spark, path) == ","
    assert delimited.preview(spark, path, n=10).count() == 1


def test_single_column_header_falls_back_to_first_candidate(spark):
    path = _write(["term", "the", "and"])
    assert delimited.guess_separator(spark, path) == "\t"
    assert [r[0] for r in delimited.preview(spark, path).collect()] == ["the", "and"]
