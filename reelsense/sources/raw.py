"""Readers and copiers for the raw source files.

* JSON lines (film and review records) bind by field name to a fixed schema.
* Tab-separated text (credits, names) binds by position, every field text, quotes literal.
* The labelled corpus is a CSV member of a ZIP archive, read with its header; bad lines
  are skipped.
* ``unzip_archives`` and ``fetch_files`` move whole files between storage locations. They
  run one file per task and stream through ``pyarrow.fs``, so no file passes through the
  driver or sits in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.schemas import CREDITS_COLUMNS, MOVIES_RAW_SCHEMA, PEOPLE_COLUMNS, REVIEWS_RAW_SCHEMA
from reelsense.sources.versions import write_table

COPY_REPORT_SCHEMA = "url string, dest string, bytes bigint, status string"
UNZIP_REPORT_SCHEMA = "archive string, member string, dest string, bytes bigint"
_CHUNK = 8 << 20


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType,
                    mode: str = "FAILFAST") -> DataFrame:
    """JSON-lines records bound by field name to ``schema``; extra fields are ignored.

    Dates arrive as text and are parsed by staging, where blank values become NULL.
    """
    return spark.read.schema(schema).option("mode", mode).option("recursiveFileLookup", "true").json(path)


def read_movies_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_json_lines(spark, path, MOVIES_RAW_SCHEMA)


def read_reviews_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_json_lines(spark, path, REVIEWS_RAW_SCHEMA)


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Tab-separated text bound by position; every field text, quotes kept literally.

    The header line stays a data row here; staging drops it. Gzip files are read whole by
    one task each (gzip cannot be split), so land them as Parquet early.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("header", "false").option("mode", "PERMISSIVE")
            .csv(path))


def read_credits_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, CREDITS_COLUMNS)


def read_people_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, PEOPLE_COLUMNS)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled corpus CSV: header, quoted multi-line fields, malformed lines skipped.

    ``row_no`` numbers the kept rows in file order within each file.
    """
    schema = "text string, sentiment string"
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
          .option("escape", '"').option("mode", "DROPMALFORMED").csv(path))
    return df.select(F.monotonically_increasing_id().alias("row_no"), "text", "sentiment")


def infer_json(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with column names and types inferred from the records, for exploration."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of ``df``, whichever the scan returns first; no order implied."""
    return df.limit(n)


# ------------------------------------------------------------------------- file movers
# The task functions below are self-contained (helpers defined inside them), so Python
# workers never need to import this package.

def _file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Paths of the files under ``path`` (a file, folder or glob); contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path")


def one_per_task(df: DataFrame) -> DataFrame:
    """``df`` spread so that each partition (task) holds exactly one row.

    Meant for file lists, which are small: rows are numbered and placed by their number
    with an identity partitioner. Hash or round-robin repartitioning could put two files
    in one task and none in another.
    """
    n = max(df.count(), 1)
    placed = (df.rdd.zipWithIndex().map(lambda row_index: (row_index[1], row_index[0]))
              .partitionBy(n, lambda index: index).values())
    return df.sparkSession.createDataFrame(placed, df.schema)


def _unzip_partition(dest_folder: str, member: str | None, apart: bool, chunk: int = _CHUNK):
    def run(batches):
        import posixpath
        import zipfile as zf_mod

        import pandas as pd_mod
        from pyarrow import fs as pafs

        def open_fs(path):
            if path.startswith("file:") and not path.startswith("file://"):
                path = "file://" + path[len("file:"):]
            return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)

        for pdf in batches:
            out = []
            for archive in pdf["path"]:
                src_fs, src_path = open_fs(archive)
                folder = dest_folder.rstrip("/") + (f"/{archive.rsplit('/', 1)[-1]}" if apart else "")
                dst_fs, dst_root = open_fs(folder)
                dst_fs.create_dir(dst_root, recursive=True)
                with src_fs.open_input_file(src_path) as raw, zf_mod.ZipFile(raw) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or member not in (None, info.filename):
                            continue
                        if posixpath.normpath(f"/{info.filename}") != f"/{info.filename}":
                            raise ValueError(f"{archive} has a member outside its folder: {info.filename}")
                        target = f"{dst_root}/{info.filename}"
                        dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                        size = 0
                        with zf.open(info) as packed, dst_fs.open_output_stream(target) as dst:
                            while block := packed.read(chunk):
                                dst.write(block)
                                size += len(block)
                        out.append((archive, info.filename, f"{folder}/{info.filename}", size))
            yield pd_mod.DataFrame(out, columns=["archive", "member", "dest", "bytes"])
    return run


def unzip_archives(spark: SparkSession, path: str, dest_folder: str, member: str | None = None,
                   apart: bool = False) -> DataFrame:
    """Write the members of every ZIP archive under ``path`` to ``dest_folder/<member>``.

    One archive per task; members stream from the archive to the destination. With ``member``,
    only the member of exactly that name is written. ``apart`` gives each archive a folder of its
    own, for archives that share member names. A name that leads out of the folder is an error.
    Returns one row per member written (archive, member, dest, bytes).
    """
    paths = one_per_task(_file_paths(spark, path))
    return paths.mapInPandas(_unzip_partition(dest_folder, member, apart), UNZIP_REPORT_SCHEMA)


def unpacked(spark: SparkSession, path: str, dest_folder: str, member: str | None = None) -> list[str]:
    """Unpack archives, each into its own folder, and return the folders that now hold files.

    A ``member`` that no archive holds is an error.
    """
    report = write_table(unzip_archives(spark, path, dest_folder, member, apart=True), f"{dest_folder.rstrip('/')}-report")
    # one name per archive
    archives = [r[0] for r in report.select(F.regexp_extract("archive", "[^/]*$", 0)).distinct().collect()]
    if member is not None and not archives:
        raise FileNotFoundError(f"no archive under {path} has a member {member}")
    return [f"{dest_folder.rstrip('/')}/{archive}" for archive in sorted(archives)]


def read_archive_member(spark: SparkSession, path: str, member: str, staging_folder: str) -> DataFrame:
    """The JSON-lines records of one member over all ZIP archives under ``path``.

    The name must match exactly. Names and types of the columns are inferred from all records, so
    archives may differ in the fields they fill. Text stays text, whatever it looks like.
    """
    return infer_json(spark, [f"{folder}/{member}" for folder in unpacked(spark, path, staging_folder, member)])


def _fetch_partition(force: bool, chunk: int = _CHUNK):
    def run(batches):
        import urllib.request as urlreq
        import uuid

        import pandas as pd_mod
        from pyarrow import fs as pafs

        def open_fs(path):
            if path.startswith("file:") and not path.startswith("file://"):
                path = "file://" + path[len("file:"):]
            return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)

        def copy(src, dst):
            total = 0
            while block := src.read(chunk):
                dst.write(block)
                total += len(block)
            return total

        for pdf in batches:
            out = []
            for url, dest in zip(pdf["url"], pdf["dest"]):
                dst_fs, dst_path = open_fs(dest)
                info = dst_fs.get_file_info(dst_path)
                if info.type != pafs.FileType.NotFound and not force:
                    out.append((url, dest, int(info.size or 0), "skipped"))
                    continue
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                # the name appears only when the file is whole, so an interrupted copy is made again
                part = f"{dst_path}.{uuid.uuid4().hex}.part"
                if url.startswith(("http://", "https://", "ftp://")):
                    with urlreq.urlopen(url) as src, dst_fs.open_output_stream(part) as dst:
                        size = copy(src, dst)
                else:
                    src_fs, src_path = open_fs(url)
                    with src_fs.open_input_stream(src_path) as src, \
                            dst_fs.open_output_stream(part) as dst:
                        size = copy(src, dst)
                dst_fs.move(part, dst_path)
                out.append((url, dest, size, "copied"))
            yield pd_mod.DataFrame(out, columns=["url", "dest", "bytes", "status"])
    return run


def fetch_files(manifest: DataFrame, force: bool = False) -> DataFrame:
    """Copy each ``url`` of ``manifest`` (url, dest) to ``dest`` unchanged, one file per task.

    A destination that already exists is skipped unless ``force``. Returns one row per
    file: (url, dest, bytes, status) with status ``copied`` or ``skipped``.
    """
    tasks = one_per_task(manifest.select("url", "dest"))
    return tasks.mapInPandas(_fetch_partition(force), COPY_REPORT_SCHEMA)


def read_zipped_csv(spark: SparkSession, archive: str, member: str, staging_folder: str) -> DataFrame:
    """The labelled corpus from the CSV member ``member`` of the ZIP file ``archive``.

    The archive is extracted to ``staging_folder`` by one task (members streamed), then the
    member is read as ``read_training_csv`` reads it: with its header, quoted multi-line
    fields kept, malformed lines skipped.
    """
    report = write_table(unzip_archives(spark, archive, staging_folder, member), f"{staging_folder.rstrip('/')}-report")
    paths = [r["dest"] for r in report.select("dest").collect()]
    if not paths:
        raise FileNotFoundError(f"{archive} has no member {member}")
    return read_training_csv(spark, paths)
