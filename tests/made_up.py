"""Synthetic images and tables for tests. Corrupt files and invalid rows are intentional."""

from __future__ import annotations

import random
import shutil
import struct
import zlib
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from breedlens.schemas import BREEDS, INPUT_SCHEMAS

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def make_timestamp(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def generate_noise_image(
    seed: int, height: int = 9, width: int = 13, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def png(samples: np.ndarray, **chunks: bytes) -> bytes:
    """Encode a (height, width, channels) array as a PNG.

    If a PLTE chunk is given, the samples are treated as palette indices.
    """
    height, width, channels = samples.shape
    colour_type = 3 if "PLTE" in chunks else PNG_COLOUR_TYPES[channels]
    scanlines = b"".join(b"\0" + row.tobytes() for row in samples)
    all_chunks = {
        "IHDR": struct.pack(
            ">IIBBBBB", width, height, 8 * samples.itemsize, colour_type, 0, 0, 0
        ),
        **chunks,
        "IDAT": zlib.compress(scanlines),
        "IEND": b"",
    }
    content = b"\x89PNG\r\n\x1a\n"
    for chunk_type, data in all_chunks.items():
        body = chunk_type.encode() + data
        content += (
            struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))
        )
    return content


def make_file_row(path: str, content: bytes, hours: float = 0) -> tuple:
    return path, make_timestamp(hours), len(content), content


def write_tables(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write the input tables to ``output_dir`` and return its path.

    Schemas, the class map and the models are copied from ``template_dir``.
    """
    for name in INPUT_SCHEMAS:
        source = f"{template_dir}/{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name in ("class_map", "model_layers"):
            shutil.copyfile(source, target)
        else:
            schema = pq.read_schema(source).remove_metadata()
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
            ]
            pq.write_table(pa.Table.from_pylist(records, schema), target)
    return str(output_dir)


_FILE_NAMES = [
    *(f"{i}.png" for i in range(40)),
    *(
        "_DSC1.jpg",
        ".hidden.png",
        ".jpg",
        "a:b.jpeg",
        "[x]{y}*?.png",
        "50% #1+2.jpg",
        "a%20b.png",
    ),
    *(
        'say "hi", dog.jpg',
        "two\nlines.png",
        " padded .png",
        "UP.JPG",
        "notes.txt",
        "é.png",
    ),
    *("\uff5e.png", "\U0001f415.png"),
]
_EDGE_CASE_PATHS = [
    *("", " ", ".", "..", "...", "..a", "/", "//", "\\"),
    *("/..", "a/..", "a/../../../x", "/a/../../b"),
    *(
        "/srv",
        "/srv/work",
        "/srv/work/",
        "/srv/workshop/a.jpg",
        "../work/a",
        "C:\\dogs\\..\\..\\1",
    ),
    *(
        "a/.\n",
        "a/\n",
        "#comment",
        "cr\rlf\r\n",
        '""',
        "\\N",
        "null",
        "e\u0301.png",
        "\ttab\t",
    ),
]
_EDGE_CASE_BREEDS = [
    None,
    "",
    " ",
    "pug",
    "Pug ",
    "N/A",
    "10",
    "2",
    "～",
    "\U0001f415",
    '"a",\n<b>&',
]


def _choose_path_variant(rng: random.Random, path: str) -> str:
    variants = [
        path,
        f"./{path}",
        path.replace("/", "\\"),
        f"x/.././{path}/",
        f"{path}//.",
    ]
    return rng.choice(variants)


def _generate_file_rows(rng: random.Random) -> list[tuple]:
    corrupt_contents = [b"", b"not a picture", png(generate_noise_image(0))[:-5]]
    paths = [
        f"{folder}/{name}"
        for folder in ("data/a", "new_images")
        for name in _FILE_NAMES
    ]
    paths += [
        "new_images/old.jpg/1.png",
        "New_Images/1.png",
        "new_images_2/1.png",
        "top.png",
    ]
    rows = []
    for i, path in enumerate(paths):
        dimensions = [(1, 1), (300, 5), (7, 230), (224, 224), (17, 31)][min(i % 23, 4)]
        content = png(generate_noise_image(i, *dimensions, channels=i % 4 + 1))
        rows.append(
            make_file_row(
                path, corrupt_contents[i % 3] if i % 11 == 5 else content, i % 4
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_score_rows(rng: random.Random, paths: list[str]) -> list[tuple]:
    invalid_probs = [
        None,
        [],
        [0.5] * 3,
        [0.2] * 5,
        *([1, 0, 0, value] for value in (None, nan, inf, -inf)),
    ]
    values = [0.0, -0.0, 0.25, 0.25, 0.5, 1.0, 2.0, -1.0, 1e-30]
    rows = [(99, "never_sound", 1, paths[0], None, make_timestamp(0))]
    for _ in range(900):
        probs = (
            rng.choice(invalid_probs)
            if rng.random() < 0.1
            else rng.choices(values, k=4)
        )
        model = rng.choice(["a", "B", "100%", ""])
        epoch = rng.choice([-1, 1, 2, 3, 9])
        hours = rng.choice([0, 0.2, 0.999, 1, 5.5, -500_000.5])
        run_id = rng.choice([1, 1, 2, 2**40])
        rows.append(
            (run_id, model, epoch, rng.choice(paths), probs, make_timestamp(hours))
        )
    return rows + rows[:60] + [rows[7]] * 300


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    values = [None, nan, inf, -inf, -0.5, 0.0, 0.0, 0.3, 0.5, 0.5, 0.9, 1.0]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 2**40, *range(3, 16)]),
            make_timestamp(rng.randrange(3)),
            rng.choice([None, "a", "a", "B", ""]),
            rng.choice(["train", "val", "val", "val", "Val", "test"]),
            rng.choice([None, -1, *range(1, 14)]),
            rng.choice(["loss", "loss", "accuracy", "f1"]),
            rng.choice(values),
        )
        for _ in range(5000)
    ]
    return rows + rows[:50]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows per table with nulls, ties, duplicates, hot keys, unusual text and invalid values."""
    rng = random.Random(1)
    labelled_paths = [f"data/a/{name}" for name in [*_FILE_NAMES, "gone.png"]]
    new_paths = [f"new_images/{name}" for name in [*_FILE_NAMES, "gone.png"]]

    image_master = [(None,) * 5] * 2
    for i, path in enumerate(labelled_paths * 2 + _EDGE_CASE_PATHS):
        breed = BREEDS[len(path) % 4] if rng.random() < 0.9 else "Pug"
        raw_path = path if path in _EDGE_CASE_PATHS else _choose_path_variant(rng, path)
        image_master.append(
            (
                raw_path,
                breed,
                "me",
                rng.choice([None, make_timestamp(i)]),
                'a, "b"\r\nc\\',
            )
        )
    for breed in _EDGE_CASE_BREEDS:
        image_master += [
            (path, breed, None, None, None) for path in (None, labelled_paths[0])
        ]
    image_master += [(None, "Pug", None, None, None), *[image_master[5]] * 80]

    splits = [
        (path, BREEDS[i % 4], i % 4, ["train", "val", "train", "test", "val"][i % 5])
        for i, path in enumerate(labelled_paths + _EDGE_CASE_PATHS)
    ]
    splits += [
        (rng.choice(labelled_paths), rng.choice(["", "Pug"]), label, split)
        for label in (-1, 0, 2, 7)
        for split in ("train", "val", "test", "Train", "val ", "")
    ]
    splits += [(splits[1][0], "other", *splits[1][2:]), *splits[:9], *[splits[0]] * 60]

    confidences = [None, nan, inf, 0.0, 1e-42, 0.5, 0.5, 0.1, 0.99999994]
    predictions = [
        (
            _choose_path_variant(rng, path),
            rng.choice([*BREEDS, ""]),
            rng.choice(confidences),
            timestamp,
        )
        for path in new_paths[3:] + new_paths[-12:] * 3 + _EDGE_CASE_PATHS
        for timestamp in [make_timestamp(rng.choice([1, 2]))]
    ]
    predictions += [predictions[0]] * 50 + [("", "Pug", 0.5, make_timestamp(0))]
    ground_truth = [
        (_choose_path_variant(rng, path), rng.choice([*BREEDS * 6, *_EDGE_CASE_BREEDS]))
        for path in new_paths[1:-2] + new_paths[-9:] * 2 + _EDGE_CASE_PATHS
    ]
    ground_truth += [(new_paths[3], "Pug")] * 40 + [(None, "Pug"), (None, None)]
    review_lists = [
        (list_id, pos, _choose_path_variant(rng, path))
        for list_id in range(40)
        for pos, path in enumerate(rng.choices(new_paths, k=list_id % 5 + 1), 1)
    ]
    review_lists += [(77, pos, path) for pos, path in enumerate(new_paths[4:34], 1)]

    vectors = np.random.default_rng(1).normal(size=(120, 64)).clip(0) * np.logspace(
        -2, 1.5, 64
    )
    vectors[:, 5], vectors[:, 6] = 0, 3
    features = []
    for i, vector in enumerate(vectors):
        split = ["train", "train", "val", "train", "test"][i % 5]
        label = [0, 2, 3, 0, 0, 3, 9][i % 7] if split == "train" else i % 4
        vector[40 + label] += 3
        features.append((i - 3, labelled_paths[i % 9], split, label, vector.tolist()))
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [value] for value in (None, nan, -inf)),
    ]
    features += [
        (200 + i, "x", ["train", "val"][i % 2], 1, vector)
        for i, vector in enumerate(invalid_vectors)
    ]
    features.append((300, "x", "holdout", 1, [1e6] * 64))

    return {
        "image_files": _generate_file_rows(rng),
        "image_master": image_master,
        "dataset_splits": splits,
        "image_features": features,
        "model_scores": _generate_score_rows(
            rng, [*labelled_paths, "unknown", "", *labelled_paths[:2] * 15]
        ),
        "run_metrics": _generate_log_rows(rng),
        "stored_predictions": predictions,
        "real_breeds": ground_truth,
        "review_lists": review_lists,
    }
