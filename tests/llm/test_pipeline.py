"""The corpus pipeline as a whole."""

import corpus_pipeline
from reelsense.sources.tables import read_table


def test_stages_filter_and_keep_columns(spark, root):
    folder = f"{root}/odd"
    docs = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after = spark.createDataFrame(after.toPandas(), docs.schema)
        sizes.append(after.count())
        docs = after
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.6 * sizes[0]
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == sizes[-1]
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded"]
