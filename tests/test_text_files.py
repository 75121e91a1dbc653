"""Typed tables read from text, against rows worked out by hand."""
from reelstats.sources.delimited import read_delimited


def test_delimited_text_follows_the_callers_schema(spark, tmp_path):
    # Made-up lines: a quoted separator, a short line, a long line, a bad number, a blank line.
    (tmp_path / "shops.txt").write_text(
        '7::"Ada::Sons"::2.5\n8::Berg\n9::Çelik::1.0::extra\nx::Dov::oops\n\n', encoding="utf-8")
    shops = read_delimited(spark, str(tmp_path / "shops.txt"), "id INT, name STRING, score DOUBLE")
    assert shops.dtypes == [("id", "int"), ("name", "string"), ("score", "double")]
    assert sorted(map(tuple, shops.collect()), key=lambda r: r[1]) == [
        (7, "Ada::Sons", 2.5), (8, "Berg", None), (None, "Dov", None), (9, "Çelik", 1.0)]
