"""Detect the column layout of each file by reading only its header or footer."""

import io
import json
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession

from viewledger.session import ship_library
from viewledger.sources.folders import (
    ARROW_SCHEMES,
    SparkFile,
    arrow_file_system,
    literal_path,
)

# Takes a file path and the open file and returns a JSON-serializable list (empty to skip the file).
LayoutDetector = Callable[[str, BinaryIO], list]


def group_by_layout(
    spark: SparkSession, path: str, detector: LayoutDetector
) -> list[tuple[list, list[str]]]:
    """Return a `(layout, paths)` pair for each distinct layout of the files at or under `path`.

    If the file count exceeds Spark's parallel listing threshold and pyarrow supports the file
    system, detection runs on the executors. In that case, paths are collected only if layouts differ.
    """
    files_df = spark.read.load(
        literal_path(path), "binaryFile", recursiveFileLookup=True
    )
    file_uris = files_df._jdf.inputFiles()
    threshold = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    )
    if len(file_uris) > threshold and file_uris[0].startswith(ARROW_SCHEMES):
        ship_library(spark)
        layouts_df = files_df.select("path").mapInArrow(
            lambda batches: _detect_file_layouts(batches, detector),
            "path string, layout string",
        )
        layouts = [
            json.loads(layout)
            for (layout,) in layouts_df.select("layout").distinct().collect()
        ]
        if len(layouts) <= 1:
            return [(layout, [literal_path(path)]) for layout in layouts if layout]
        file_layouts = layouts_df.collect()
    else:
        paths = [unquote(uri) for uri in file_uris]
        file_layouts = [
            (
                file_path,
                _detect_layout(file_path, SparkFile(spark, file_path), detector),
            )
            for file_path in paths
        ]

    paths_by_layout: dict[str, list[str]] = {}
    for file_path, layout in sorted(file_layouts):
        paths_by_layout.setdefault(layout, []).append(literal_path(file_path))
    return [
        (json.loads(layout), paths)
        for layout, paths in paths_by_layout.items()
        if json.loads(layout)
    ]


def _detect_file_layouts(
    batches: Iterator[pa.RecordBatch], detector: LayoutDetector
) -> Iterator[pa.RecordBatch]:
    def read_layout(file_path: str) -> str:
        fs, fs_path = arrow_file_system(file_path)
        return _detect_layout(file_path, fs.open_input_file(fs_path), detector)

    for batch in batches:
        layouts = [read_layout(file_path) for file_path in batch["path"].to_pylist()]
        yield batch.append_column("layout", pa.array(layouts, pa.string()))


def _detect_layout(
    file_path: str, file: io.RawIOBase | pa.NativeFile, detector: LayoutDetector
) -> str:
    with file:
        is_empty = not file.read(1)
        file.seek(0)
        return json.dumps([] if is_empty else detector(file_path, file))
