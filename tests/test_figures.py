import base64
from collections import defaultdict
from xml.etree import ElementTree

import numpy as np
import pytest

from breedlens import schemas
from breedlens.operators.figures import draw_panels
from breedlens.queries import evaluation, review
from tests import brute_force
from tests.comparing import run_sql
from tests.made_up import make_file_row, generate_noise_image, png


def get_text_labels(element):
    return [text.text for text in element.findall(".//{*}text")]


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_panels_render_caption_and_thumbnail_for_each_entry(spark, data_dir):
    pages = defaultdict(list)
    for entry in run_sql(
        f"{review.COMPARE_PREDICTIONS_SQL} ORDER BY pos", data_dir
    ).to_pylist():
        pages[entry["list_id"], (entry["pos"] + 11) // 12].append(entry)

    panels = review.review_panels(spark, data_dir).collect()
    assert sorted(row[:3] for row in panels) == sorted(
        (*key, len(v)) for key, v in pages.items()
    )
    for panel in panels:
        tiles = ElementTree.fromstring(panel.svg).findall("{*}g")
        for tile, entry in zip(tiles, pages[panel[:2]], strict=True):
            assert " ".join(get_text_labels(tile)) == entry["title"].replace("\n", " ")
            if reference := brute_force.pictures(data_dir).get(
                entry["image_file_path"]
            ):
                thumbnail = base64.b64decode(
                    tile.find("{*}image").get("href").partition(",")[2]
                )
                actual = brute_force.resize(brute_force.decode_png(thumbnail))
                np.testing.assert_allclose(
                    actual.astype(int), brute_force.resize(reference[1]), atol=3
                )


def test_panels_paginate_long_lists_and_escape_markup(spark):
    entries = [
        (1, n, "ab"[n % 2], "Pug", "<b>&" if n == 13 else "Pug") for n in range(1, 15)
    ]
    schema = f"{schemas.INPUT_SCHEMAS['review_lists']}, predicted_label string, real_breed string"
    files_df = spark.createDataFrame(
        [make_file_row("a", png(generate_noise_image(1))), make_file_row("b", b"")],
        schemas.FILES_SCHEMA,
    )
    first_page, second_page = sorted(
        draw_panels(spark.createDataFrame(entries, schema), files_df).collect()
    )
    assert (first_page[:4], second_page[:4]) == ((1, 1, 12, 0), (1, 2, 2, 1))
    unreadable_tile, readable_tile = ElementTree.fromstring(second_page.svg).findall(
        "{*}g"
    )
    assert get_text_labels(unreadable_tile) == ["Predicted: Pug", "Real: <b>&"]
    assert (
        unreadable_tile.find("{*}image") is None
        and readable_tile.find("{*}image") is not None
    )


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_heat_maps_render_final_confusion_counts(spark, data_dir):
    matrices = defaultdict(list)
    expected = run_sql(
        f"{evaluation.FINAL_CONFUSION_TABLE_SQL} ORDER BY true_breed", data_dir
    )
    for run_id, model, epoch, _, *counts in map(dict.values, expected.to_pylist()):
        matrices[run_id, model, epoch] += counts

    heat_maps = evaluation.confusion_heat_maps(spark, data_dir).collect()
    assert sorted(row[:3] for row in heat_maps) == sorted(matrices)
    for row in heat_maps:
        svg_root, counts = ElementTree.fromstring(row.svg), matrices[row[:3]]
        assert list(map(int, get_text_labels(svg_root)[-16:])) == counts
        opacities = [
            float(cell.get("fill-opacity")) for cell in svg_root.findall("{*}rect")[1:]
        ]
        assert opacities == pytest.approx(np.array(counts) / max(*counts, 1), abs=0.01)
