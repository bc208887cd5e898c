"""Vector maps as SVG documents of any size.

A document is a small index that shows its parts on top of each other. Each
part is an SVG file of its own, written by the task that holds its elements,
so no task ever holds a whole map.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import stored
from tessella.sinks.files import save, write_files

#: A part is closed when its elements reach this size.
PART_BYTES = 16 << 20

View = tuple[int, int, int, int]


def _opening(view: View) -> str:
    x, y, width, height = view
    return f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" viewBox="{x} {y} {width} {height}">\n'


def write_svg(elements: DataFrame, order: str, views: dict[str, View], folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write each document of ``views`` (name to x, y, width, height); returns name, path and bytes of all files.

    ``elements`` holds the SVG text ``element`` and the ``document`` that it
    belongs to; later ones in ``order`` are drawn on top. Documents without
    elements get an index without parts, null elements are left out.
    """

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, numbers = TaskContext.get().partitionId(), count()

        def part(document: str, lines: list[str]) -> pa.RecordBatch:
            name = f"{document}-part-{task:06d}-{next(numbers):06d}.svg"
            body = _opening(views[document]) + "\n".join(lines) + "\n</svg>\n"
            [(_, path, size)] = save(folder, [(name, body.encode())])
            return pa.RecordBatch.from_pylist([{"document": document, "name": name, "path": path, "bytes": size}])

        current, lines, size = None, [], 0
        for batch in batches:
            for document, element in zip(batch["document"].to_pylist(), batch["element"].to_pylist()):
                if lines and (document != current or size >= part_bytes):
                    yield part(current, lines)
                    lines, size = [], 0
                current = document
                lines.append(element)
                size += len(element)
        if lines:
            yield part(current, lines)

    drawn = elements.where(F.col("element").isNotNull()).select("document", order, "element")
    ranges = drawn.repartitionByRange("document", order).sortWithinPartitions("document", order)
    parts = stored(ranges.select("document", "element").mapInArrow(write_parts, "document string, name string, path string, bytes long"), "svg_parts")

    rows = [(name, _opening(view), *view) for name, view in views.items()]
    documents = elements.sparkSession.createDataFrame(rows, "document string, opening string, x int, y int, width int, height int")
    shown = F.format_string('<image href="%s" x="%d" y="%d" width="%d" height="%d"/>\n', "name", "x", "y", "width", "height")
    index = documents.join(parts, "document", "left").groupBy("document", "opening").agg(F.array_sort(F.collect_list(F.when(F.col("name").isNotNull(), shown))).alias("images"))
    body = F.concat("opening", F.array_join("images", ""), F.lit("</svg>\n")).alias("svg")
    indexes = write_files(index.select("document", body), folder, F.concat("document", F.lit(".svg")), "svg", binary=False)
    return parts.drop("document").unionByName(stored(indexes, "svg_indexes"))
