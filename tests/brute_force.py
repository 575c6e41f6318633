"""Naive reference implementations of image and model operations, independent of the library."""

from __future__ import annotations

import struct
import zlib
from fractions import Fraction
from functools import cache
from math import ceil, cos, floor, radians, sin

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def decode_png(content: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    n_channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    scanlines = [[0] * (width + 1) * n_channels]
    for _ in range(height):
        filter_type = next(data)
        scanline = [0] * n_channels
        for x in range(width * n_channels):
            left, up, upper_left = (
                scanline[x],
                scanlines[-1][x + n_channels],
                scanlines[-1][x],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda value: abs(left + up - upper_left - value),
            )
            scanline.append(
                (next(data) + [0, left, up, (left + up) // 2, paeth][filter_type]) % 256
            )
        scanlines.append(scanline)
    samples = np.array(scanlines, np.uint8).reshape(height + 1, width + 1, n_channels)[
        1:, 1:
    ]
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 0, 0] if n_channels < 3 else [0, 1, 2]]


def decode_jpeg(content: bytes) -> np.ndarray:
    """Decode a baseline JPEG with no subsampling and one Huffman table per segment."""
    quant_tables, huffman_codes, offset, marker = {}, {}, 2, None
    while marker != 0xDA:
        _, marker, length = struct.unpack_from(">BBH", content, offset)
        body, offset = content[offset + 4 : offset + 2 + length], offset + 2 + length
        if marker == 0xDB:
            quant_tables.update(
                {body[i]: list(body[i + 1 : i + 65]) for i in range(0, len(body), 65)}
            )
        elif marker == 0xC0:
            (height, width), quant_table_ids = (
                struct.unpack_from(">HH", body, 1),
                body[8::3],
            )
        elif marker == 0xC4:
            first_code, symbols = 0, iter(body[17:])
            for n_bits, count in enumerate(body[1:17], 1):
                for code in range(first_code, first_code + count):
                    huffman_codes[body[0], f"{code:0{n_bits}b}"] = next(symbols)
                first_code = 2 * (first_code + count)
    bitstream = iter(
        "".join(f"{byte:08b}" for byte in content[offset:].replace(b"\xff\0", b"\xff"))
    )

    def read_coefficient(table_id: int) -> tuple[int, int]:
        code = ""
        while (table_id, code) not in huffman_codes:
            code += next(bitstream)
        bits = "".join(
            next(bitstream) for _ in range(huffman_codes[table_id, code] % 16)
        )
        value = int(bits or "0", 2) - (2 ** len(bits) - 1) * bits.startswith("0")
        return huffman_codes[table_id, code], value

    zigzag = sorted(np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[1 - sum(pos) % 2]))
    basis = np.cos(np.outer(np.arange(8) + 0.5, np.arange(8)) * np.pi / 8) / [
        8**0.5,
        *[2] * 7,
    ]
    planes = np.zeros((3, height + 7, width + 7))
    dc_values = [0, 0, 0]
    for y, x, plane in np.ndindex(
        ceil(height / 8), ceil(width / 8), len(quant_table_ids)
    ):
        dc_table_id, ac_table_id = divmod(body[2 + 2 * plane], 16)
        dc_values[plane] += read_coefficient(dc_table_id)[1]
        coefficients = [dc_values[plane]]
        while (
            len(coefficients) < 64 and (entry := read_coefficient(16 + ac_table_id))[0]
        ):
            coefficients += [0] * (entry[0] // 16) + [entry[1]]
        block = np.zeros((8, 8))
        for pos, value, step in zip(
            zigzag, coefficients, quant_tables[quant_table_ids[plane]]
        ):
            block[pos] = value * step
        planes[plane, 8 * y : 8 * y + 8, 8 * x : 8 * x + 8] = basis @ block @ basis.T
    luma, cb, cr = planes[:, :height, :width].round().clip(-128, 127)
    rgb = [luma + 1.402 * cr, luma - 0.344136 * cb - 0.714136 * cr, luma + 1.772 * cb]
    return (np.dstack(rgb) + 128).round().clip(0, 255).astype(np.uint8)


@cache
def pictures(data_dir: str) -> dict[str, tuple[str, np.ndarray]]:
    """Return the format and RGB pixels of every decodable image, keyed by path."""
    images = {}
    for row in table(data_dir, "image_files"):
        content = row["content"]
        if content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND":
            images[row["file_path"]] = "png", decode_png(content)
        elif content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9"):
            images[row["file_path"]] = "jpeg", decode_jpeg(content)
    return images


def is_new_picture(path: str) -> bool:
    folder, _, name = path.rpartition("/")
    return folder == "new_images" and name.endswith((".jpg", ".jpeg", ".png"))


def resize(rgb: np.ndarray) -> np.ndarray:
    rows, columns = (
        [floor((2 * i + 1) * n / 448) for i in range(224)] for n in rgb.shape[:2]
    )
    return rgb[np.ix_(rows, columns)]


def preprocess(rgb: np.ndarray, augmentation=None) -> np.ndarray:
    image = resize(rgb) / 255
    if augmentation is None:
        return image
    rotation, shift_x, shift_y, shear, zoom_x, zoom_y, flip = augmentation
    r, s = radians(rotation), radians(shear)
    y, x = np.mgrid[:224, :224]
    a, b = zoom_x * (x - 111.5), zoom_y * (y - 111.5)
    u = a - b * sin(s) + 224 * shift_x
    v = b * cos(s) + 224 * shift_y
    column = (111.5 + u * cos(r) - v * sin(r)).clip(0, 223)
    row = (111.5 + u * sin(r) + v * cos(r)).clip(0, 223)
    warped = np.zeros_like(image)
    for neighbour_row in (np.floor(row), np.floor(row) + 1):
        for neighbour_column in (np.floor(column), np.floor(column) + 1):
            weight = (1 - abs(row - neighbour_row)) * (
                1 - abs(column - neighbour_column)
            )
            indices = neighbour_row.clip(0, 223).astype(int), neighbour_column.clip(
                0, 223
            ).astype(int)
            warped += weight[..., None] * image[indices]
    return warped[:, ::-1] if flip else warped


def grid(image: np.ndarray) -> np.ndarray:
    return image.reshape(4, 56, 4, 56, 3).mean(axis=(1, 3)).ravel()


def read_layers(data_dir: str, uri: str = "local/classifier") -> list[dict]:
    rows = [row for row in table(data_dir, "model_layers") if row["model_uri"] == uri]
    return sorted(rows, key=lambda row: row["layer_no"])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def forward(layers: list[dict], x: np.ndarray) -> np.ndarray:
    """Run a forward pass on a single (height, width, channels) image or feature vector."""
    for layer in layers:
        kind, kernel_size = layer["kind"], layer["side"]
        if kind == "flatten":
            x = x.ravel()
        elif kind == "dense":
            x = x @ np.reshape(layer["weights"], (layer["n_in"], -1)) + layer["bias"]
        elif kind == "conv":
            weights = np.reshape(
                layer["weights"], (kernel_size, kernel_size, layer["n_in"], -1)
            )
            padded, size = np.pad(
                x, [(kernel_size // 2, kernel_size // 2)] * 2 + [(0, 0)]
            ), len(x)
            x = layer["bias"] + sum(
                padded[i : i + size, j : j + size] @ weights[i, j]
                for i, j in np.ndindex(kernel_size, kernel_size)
            )
        else:
            windows = x.reshape(
                len(x) // kernel_size,
                kernel_size,
                len(x) // kernel_size,
                kernel_size,
                -1,
            )
            x = (
                windows.max(axis=(1, 3))
                if kind == "max_pool"
                else windows.mean(axis=(1, 3))
            )
        if layer["activation"]:
            x = np.maximum(x, 0) if layer["activation"] == "relu" else softmax(x)
    return x


def read_valid_samples(
    data_dir: str, *splits: str
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the IDs, feature vectors and labels of the valid samples in the given splits."""
    rows = [
        row
        for row in table(data_dir, "image_features")
        if row["split"] in splits
        and 0 <= row["label"] < 4
        and is_valid_vector(row["features"])
    ]
    columns = "sample_id", "features", "label"
    ids, vectors, labels = ([row[column] for row in rows] for column in columns)
    return ids, np.array(vectors), np.array(labels)


def is_valid_vector(vector: list | None, length: int = 64) -> bool:
    return (
        len(vector or []) == length
        and None not in vector
        and bool(np.isfinite(vector).all())
    )


def balanced_weights(labels) -> dict[int, float]:
    labels = list(labels)
    return {
        label: len(labels) / (len(set(labels)) * labels.count(label))
        for label in set(labels)
    }


def quality(pairs: list[tuple[int, int]]) -> list[float]:
    """Compute accuracy and weighted precision, recall and F1 from (truth, prediction) pairs."""
    totals = np.zeros(4)
    for label in {truth for truth, _ in pairs}:
        support = sum(truth == label for truth, _ in pairs)
        n_predicted = sum(prediction == label for _, prediction in pairs)
        tp = pairs.count((label, label))
        precision = tp / max(n_predicted, 1)
        f1 = 2 * tp / (support + n_predicted)
        totals += [tp, support * precision, tp, support * f1]
    return (totals / max(len(pairs), 1)).tolist()


def split_sizes(class_counts: dict) -> dict[tuple, int]:
    """Return nonzero row counts per (label, split) for a 70/15/15 largest-remainder split."""

    def allocate(total: int, counts: dict) -> dict:
        quotas = {
            label: Fraction(total * n, sum(counts.values()) or 1)
            for label, n in counts.items()
        }
        by_remainder = sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))
        rounded_up = by_remainder[: total - sum(map(floor, quotas.values()))]
        return {label: floor(quotas[label]) + (label in rounded_up) for label in quotas}

    n_holdout = ceil(Fraction(3 * sum(class_counts.values()), 10))
    train = allocate(sum(class_counts.values()) - n_holdout, class_counts)
    val = allocate(
        n_holdout // 2,
        {label: class_counts[label] - train[label] for label in class_counts},
    )
    test = {
        label: class_counts[label] - train[label] - val[label] for label in class_counts
    }
    splits = {"train": train, "val": val, "test": test}
    return {
        (label, name): n
        for name, split in splits.items()
        for label, n in split.items()
        if n
    }
