"""Text and table outputs."""

from __future__ import annotations

import shutil

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def write_text(lines: DataFrame, path: str, column: str = "value") -> str:
    """Write one text line per row of ``column``; the folder must be new."""
    lines.select(column).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path


def join_pieces(spark: SparkSession, pieces: str, path: str) -> str:
    """Copy the text files in ``<pieces>/<name>/piece=<n>`` into one file in ``<path>/<name>``, in order of ``n``.

    One task copies the bytes of each file, a buffer at a time.  The folder ``pieces``, which the caller has just
    written, is then removed.  Both are folders that pyarrow can open on every executor.
    """
    system, root = fs.FileSystem.from_uri(pieces)
    names = [found.base_name for found in system.get_file_info(fs.FileSelector(root)) if found.type == fs.FileType.Directory]

    def copy(name: str) -> None:
        system, root = fs.FileSystem.from_uri(pieces)
        target, folder = fs.FileSystem.from_uri(path)
        files = [found.path for found in system.get_file_info(fs.FileSelector(f"{root}/{name}", recursive=True)) if found.path.endswith(".txt")]
        target.create_dir(f"{folder}/{name}")
        with target.open_output_stream(f"{folder}/{name}/lines.txt") as out:
            for file in sorted(files, key=lambda file: (int(file.split("/piece=")[-1].split("/")[0]), file)):
                with system.open_input_stream(file) as lines:
                    shutil.copyfileobj(lines, out, 1 << 20)

    if names:
        spark.sparkContext.parallelize(names, min(len(names), 1000)).foreach(copy)
    system.delete_dir(root)
    return path
