"""Raw-format readers and the vocabulary round trip, on rows and files the tests build."""

import csv
import zipfile

from pyspark.sql import functions as F

from reelsense.functions.text import OOV_TOKEN
from reelsense.plans import vocabulary as V
from reelsense.sources import raw
from reelsense.sources.tables import read_table


def test_zipped_csv_round_trip(spark, root, tmp_out):
    # Corpus rows from the test tables, plus made-up awkward rows: a quoted multi-line text,
    # an embedded quote and a line with too many fields (skipped as malformed).
    corpus = read_table(spark, f"{root}/odd", "training_reviews").where(
        F.col("text").isNotNull() & F.col("sentiment").isNotNull()).orderBy("row_no").limit(200)
    rows = [(r["text"], r["sentiment"]) for r in corpus.collect()]
    rows += [("first line\nsecond line", "0"), ('she said "fine"', "1")]
    path = f"{tmp_out}/train.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        w.writerow(["text", "sentiment"])
        w.writerows(rows)
        f.write("too,many,fields\n")
    with zipfile.ZipFile(f"{tmp_out}/corpus.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.write(path, "train.csv")
    got = raw.read_zipped_csv(spark, f"{tmp_out}/corpus.zip", "train.csv", f"{tmp_out}/staged")
    got_rows = sorted((r["text"], r["sentiment"]) for r in got.collect())
    assert got_rows == sorted(rows)
    assert got.select("row_no").distinct().count() == len(rows)


def test_tsv_reader_keeps_quotes_and_header_row(spark, tmp_out):
    # Made-up credit lines: a stray quote must not swallow the tab that follows it.
    lines = ["tconst\tordering\tnconst\tcategory\tjob\tcharacters",
             'tt1\t1\tnm1\tactor\t\\N\t["He said \\"hi"]',
             'tt2\t2\tnm2\tactress\t"odd\t\\N']
    path = f"{tmp_out}/credits.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = raw.read_credits_tsv(spark, path)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == 3
    assert got[0] == ("tconst", "ordering", "nconst", "category", "job", "characters")
    assert got[2][4] == '"odd' and got[2][5] == "\\N"


def test_vocabulary_decode_inverts_encode(spark, root):
    corpus = read_table(spark, f"{root}/sf0.01", "training_reviews").where(F.col("text").isNotNull())
    vocab = V.fit_vocabulary(corpus, vocab_size=50)
    texts = corpus.select("row_no", "text")
    enc = V.encode_texts(texts, "text", vocab, 50, out="ids")
    dec = V.decode(enc.withColumn("tokens", V.tokenize(F.col("text"))), "ids", vocab, 50)
    known = {r["word"] for r in vocab.collect()}
    for r in dec.limit(50).collect():
        want = [t if t in known else OOV_TOKEN for t in r["tokens"]]
        assert r["words"] == want


def test_decode_drops_padding_and_marks_unknown_ids(spark):
    vocab = spark.createDataFrame([("the", 2, 10), ("film", 3, 5), (OOV_TOKEN, 1, None)],
                                  "word string, word_id int, occurrences bigint")
    df = spark.createDataFrame([(1, [2, 3, 1, 0, 0]), (2, []), (3, None), (4, [3, 99])],
                               "k int, ids array<int>")
    got = {r["k"]: r["words"] for r in V.decode(df, "ids", vocab, 10).collect()}
    assert got == {1: ["the", "film", OOV_TOKEN], 2: [], 3: None, 4: ["film", None]}


def test_one_file_per_task(spark):
    files = spark.createDataFrame([(f"file-{i}",) for i in range(23)], "path string").repartition(5)
    sizes = raw.one_per_task(files).rdd.glom().map(len).collect()
    assert sizes == [1] * 23
