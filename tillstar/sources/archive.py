"""Extract an archived drop folder into files. Spark's built-in writers cannot set output file names."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from tillstar.files import Folder
from tillstar.runtime import force_evaluation, repartition_if_small


def extract_archive(archive_df: DataFrame, path: str) -> str:
    """Write each (`file_path`, `file_text`) row as a file under `path`, and return `path`.

    Each write is atomic and idempotent. An existing file with identical content is skipped, so task
    retries are safe; one with different content raises `FileExistsError`.
    """
    fs, root = _open(archive_df.sparkSession, path)
    staging_dir = f"{root}.drafts"
    fs.create_dir(root)
    fs.create_dir(staging_dir)

    def write_file(name: str, content: bytes) -> None:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a path inside the drop folder.")
        target_path = f"{root}/{name}"
        staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
        if fs.get_file_info(target_path).is_file:
            with fs.open_input_file(target_path) as file:
                if file.read() != content:
                    raise FileExistsError(f"{target_path} exists with other content.")
            return
        with fs.open_output_stream(staging_path, compression=None) as file:
            file.write(content)
        fs.create_dir(target_path.rpartition("/")[0])
        fs.move(staging_path, target_path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_path"], batch["content"]):
                write_file(name.as_py(), content.as_py())
            yield batch.select(["file_path"])

    files_df = repartition_if_small(
        archive_df.selectExpr("file_path", "binary(file_text) AS content"), "file_path"
    )
    force_evaluation(files_df.mapInArrow(write_batches, "file_path string"))
    return path


def _open(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path for use on executors."""
    uri = Folder(spark, path).path
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
