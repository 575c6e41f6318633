"""Figures as self-contained SVG strings, one per row, so they can be rendered in parallel."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import format_decimal, floor_div
from breedlens.imaging.chunks import map_chunks, to_rgb_arrays
from breedlens.operators.joins import salted_join
from breedlens.operators.pictures import attach_images
from breedlens.operators.review import PANEL_SIZE
from breedlens.operators.scores import MODEL_KEY
from breedlens.schemas import PATH

_SVG = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="%s" height="%s" font-family="sans-serif" '
    'font-size="14" text-anchor="middle"><rect width="100%%" height="100%%" fill="white"/>%s</svg>'
)
_TEXT = '<text x="%s" y="%s">%s</text>'

_PANEL_COLUMNS = 3
_TILE_WIDTH = 240
_TILE_HEIGHT = 280
_TILE = '<g transform="translate(%s,%s)" fill="%s">%s%s%s</g>'
_THUMBNAIL = (
    '<image x="8" y="48" width="224" height="224" href="data:image/png;base64,%s"/>'
)
_UNREADABLE = '<rect x="8" y="48" width="224" height="224" fill="gainsboro"/>'

_CELL_WIDTH, _CELL_HEIGHT = 130, 60
_CELL = (
    '<rect x="%s" y="%s" width="128" height="58" fill="#5598e7" fill-opacity="%s"/>%s'
)


def _svg_text(x: Column | int, y: Column | int, text: Column) -> Column:
    escaped = F.replace(
        F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )
    escaped = F.replace(escaped, F.lit(">"), F.lit("&gt;"))
    return F.format_string(
        _TEXT, F.lit(x), F.lit(y), F.regexp_replace(escaped, r"\p{Cntrl}", " ")
    )


def _encode_png(rgb: np.ndarray) -> bytes:
    header = struct.pack(">IIBBBBB", rgb.shape[1], rgb.shape[0], 8, 2, 0, 0, 0)
    scanlines = np.pad(rgb.reshape(len(rgb), -1), ((0, 0), (1, 0)))
    chunks = b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND"
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def draw_panels(comparison: DataFrame, files: DataFrame) -> DataFrame:
    """Render each review list as pages of captioned images, with misclassifications in red.

    Each thumbnail is generated once and reused across lists. A page holds at most twelve images.
    """
    thumbnails = map_chunks(
        attach_images(comparison.select(PATH).distinct(), files),
        lambda chunk: [pa.array(map(_encode_png, to_rgb_arrays(chunk)))],
        "thumbnail binary",
    )
    encoded = F.regexp_replace(F.base64("thumbnail"), r"\s", "")
    image = F.when(F.col("thumbnail").isNotNull(), F.format_string(_THUMBNAIL, encoded))
    is_misclassified = F.col("predicted_label") != F.col("real_breed")
    tile_idx = F.pmod(F.col("pos") - 1, F.lit(PANEL_SIZE))
    centre_x = _TILE_WIDTH // 2
    tile = F.format_string(
        _TILE,
        tile_idx % _PANEL_COLUMNS * _TILE_WIDTH,
        floor_div(tile_idx, _PANEL_COLUMNS) * _TILE_HEIGHT,
        F.when(is_misclassified, "firebrick").otherwise("black"),
        _svg_text(
            centre_x, 20, F.concat_ws("", F.lit("Predicted: "), "predicted_label")
        ),
        _svg_text(centre_x, 38, F.concat_ws("", F.lit("Real: "), "real_breed")),
        image.otherwise(_UNREADABLE),
    )
    size = _PANEL_COLUMNS * _TILE_WIDTH, PANEL_SIZE // _PANEL_COLUMNS * _TILE_HEIGHT
    tiles = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", "tile")))["tile"], ""
    )
    return (
        salted_join(comparison, thumbnails, PATH, "left", rows_per_task=5000)
        .withColumns(
            {"page": F.ceil(F.col("pos") / PANEL_SIZE).cast("int"), "tile": tile}
        )
        .groupBy("list_id", "page")
        .agg(
            F.count("*").alias("n_pictures"),
            F.count_if(is_misclassified).alias("n_wrong"),
            F.format_string(_SVG, *map(F.lit, size), tiles).alias("svg"),
        )
    )


def draw_heat_maps(matrices: DataFrame) -> DataFrame:
    """Render each confusion ``matrix`` as a heat map: true breeds in rows, predicted in columns."""
    _, *count_fields = matrices.schema["matrix"].dataType.elementType.names
    counts = F.transform(
        "matrix", lambda row: F.array(*(row[name] for name in count_fields))
    )
    n_classes = len(count_fields)

    def cell_centre(column: Column | int, row: Column | int) -> tuple:
        """Return the centre of a cell. Column -1 and row -1 hold the breed labels."""
        x = (column + 1) * _CELL_WIDTH
        y = (row + 2) * _CELL_HEIGHT
        return x + _CELL_WIDTH // 2, y + _CELL_HEIGHT // 2 + 5

    def draw_cell(count: Column, idx: Column) -> Column:
        column = idx % n_classes
        row = floor_div(idx, n_classes)
        opacity_pct = floor_div(
            100 * count, F.greatest(F.array_max("counts"), F.lit(1))
        )
        top_left = (column + 1) * _CELL_WIDTH, (row + 2) * _CELL_HEIGHT
        count_text = _svg_text(*cell_centre(column, row), count.cast("string"))
        return F.format_string(
            _CELL, *top_left, format_decimal(opacity_pct, 2), count_text
        )

    def draw_axis_labels(breed: Column, idx: Column) -> Column:
        return F.concat(
            _svg_text(*cell_centre(idx, -1), breed),
            _svg_text(*cell_centre(-1, idx), breed),
        )

    width = (n_classes + 1) * _CELL_WIDTH
    height = (n_classes + 2) * _CELL_HEIGHT
    title = F.format_string(
        "%s of run %s on test, epoch %s", "model", "run_id", "epoch"
    )
    body = F.concat_ws(
        "",
        _svg_text(width // 2, _CELL_HEIGHT // 2, title),
        _svg_text(*cell_centre(-1, -1), F.lit("true \\ predicted")),
        F.transform("matrix.true_breed", draw_axis_labels),
        F.transform("counts", draw_cell),
    )
    svg = F.format_string(_SVG, F.lit(width), F.lit(height), body).alias("svg")
    return matrices.withColumn("counts", F.flatten(counts)).select(
        *MODEL_KEY, "epoch", svg
    )
