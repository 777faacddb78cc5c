"""Corpus jobs on text files: the same rows as on tables, and what they publish."""

import re

from quarry.operators import cooccurrence as co
from quarry.plans import corpus


def test_pairs_from_text_files_equal_those_from_tables(spark, tmp_path, odd):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet").where(r"NOT value RLIKE '[\r\n]'")
    entries = spark.read.parquet(f"{odd}/lemma_entries.parquet").where(r"NOT value RLIKE '[\r\n]'")
    lines.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    entries.write.parquet(f"{tmp_path}/lemma_entries.parquet")
    lines.select("value").repartition(3).write.text(f"{tmp_path}/texts")
    (tmp_path / "dictionary.csv").write_text("\r\n".join(r["value"] for r in entries.orderBy("line_no").collect()) + "\n", encoding="utf-8", newline="")
    from_text = corpus.lemma_pairs_from_text(spark, f"{tmp_path}/texts", f"{tmp_path}/dictionary.csv", f"{tmp_path}/out")
    key = lambda r: (r["w1"], r["w2"])
    got = {key(r): (r["locs"], r["n"]) for r in from_text.collect()}
    assert got == {key(r): (r["locs"], r["n"]) for r in corpus.lemma_pairs_job(spark, str(tmp_path), f"{tmp_path}/out2").collect()}
    published = {}
    for r in spark.read.text(f"{tmp_path}/out").collect():
        words, locs = r["value"].split("\t", 1)
        published[tuple(words.split(" "))] = re.findall("<(.*?)>(?= <|$)", locs)
    assert published == {k: locs for k, (locs, _) in got.items()}


def test_line_breaks_of_every_kind_end_a_line(spark, tmp_path):
    # Corpus lines made up for the test.
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "a.txt").write_bytes(b"<1> arma uirum\r<2> uirum cano\r\n\n<3> arma cano\n<1> arma uirum\n")
    (tmp_path / "d.csv").write_bytes(b"uirum,uir\rcano,canto\r\ncano,cano2\n")
    got = corpus.lemma_pairs_from_text(spark, f"{tmp_path}/texts", f"{tmp_path}/d.csv", f"{tmp_path}/out").where("w1 < w2").collect()
    assert {(r["w1"], r["w2"]): r["locs"] for r in got} == {("arma", "uir"): ["1", "1"], ("cano2", "uir"): ["2"], ("arma", "cano2"): ["3"]}


def test_shared_phrases_stay_within_lines(spark):
    rows = [("f", 1, "<a> Iam, uos b c d"), ("f", 1, "<a> Iam, uos b c d"), ("g", 1, "<b> jam VOS b c"), ("g", 2, "<c> d"), ("f", 2, "<d> x y z w"), ("f", 3, "<e> x y z w")]
    got = co.shared_phrases(spark.createDataFrame(rows, "file string, line_no long, value string")).collect()
    assert [tuple(r) for r in got] == [("iam uos b c", 2, 2, ["a", "b"])]


def test_published_locations_are_compressed_lines(spark, small, tmp_path):
    out = f"{tmp_path}/concordance"
    rows = corpus.concordance_job(spark, small, out).collect()
    lines = {r["value"] for r in spark.read.text(out).collect()}
    assert lines == {f"{r['lemma']} {r['form']}\t{' '.join(f'<{x}>' for x in r['locs'])}" for r in rows}
    assert {p.suffix for p in (tmp_path / "concordance").glob("part-*")} == {".gz"}
