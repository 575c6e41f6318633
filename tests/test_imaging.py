"""Tests for image decoding and pixel transforms. Truncated and corrupted files are synthetic."""

import struct
import timeit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from breedlens.imaging import pixels
from breedlens.imaging.chunks import apply_warps, prepare_network_input, rechunk
from breedlens.imaging.decoder import FULL_SIZE, decode
from breedlens.operators import pictures
from breedlens.operators.inference import with_external_model
from breedlens.schemas import FILES_SCHEMA
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.made_up import make_file_row, generate_noise_image, png


def create_files_df(spark, contents):
    rows = [
        make_file_row(f"{index:05}", content) for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def decoded(spark, contents, max_side=FULL_SIZE):
    decoded_df = pictures.decode_files(
        create_files_df(spark, contents), max_side=max_side
    ).orderBy("file_path")
    return [
        image
        and np.frombuffer(image.rgb, np.uint8).reshape(image.height, image.width, 3)
        for _, image in decoded_df.collect()
    ]


def encode_subsampled_jpeg(spark, rgb, progressive):
    """Encode an RGB array as a chroma-subsampled JPEG using the JVM's ImageIO encoder."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(png(rgb)))
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    write_params = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    write_params.setProgressiveMode(int(progressive))
    buffer = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    methods = java.lang.Class.forName("javax.imageio.ImageWriter").getMethods()
    calls = {
        "setOutput": [stream],
        "write": [None, imageio.IIOImage(image, None, None), write_params],
    }
    for name, values in calls.items():
        java_args = spark.sparkContext._gateway.new_array(java.lang.Object, len(values))
        java_args[:] = values
        signature = name, len(values)
        method = next(
            m for m in methods if (m.getName(), m.getParameterCount()) == signature
        )
        method.invoke(writer, java_args)
    stream.close()
    return bytes(buffer.toByteArray())


@pytest.fixture(scope="module")
def jpegs(tiny_dir):
    """Return the bytes and independently decoded reference pixels of each stored JPEG."""
    reference_images = brute_force.pictures(tiny_dir)
    return [
        (row["content"], reference_images[row["file_path"]][1])
        for row in brute_force.table(tiny_dir, "image_files")
        if reference_images.get(row["file_path"], [None])[0] == "jpeg"
    ]


def test_png_variants_decode_to_stored_pixel_values(spark):
    rgba = generate_noise_image(1, channels=4)
    palette = generate_noise_image(2, 256, 1).reshape(256, 3)
    grey, rgb = rgba[..., :1], rgba[..., :3]
    cases = [
        (png(rgb, gAMA=struct.pack(">I", 100_000)), rgb),
        (png(rgba), rgb),
        (png(rgb, tRNS=bytes(6)), rgb),
        (png(grey), grey.repeat(3, axis=2)),
        (png(rgba[..., :2]), grey.repeat(3, axis=2)),
        (png(grey, PLTE=palette.tobytes(), tRNS=bytes(200)), palette[grey[..., 0]]),
        (png((rgb * np.uint16(257)).astype(">u2")), rgb),
        (png(rgb) + b"trailing bytes", rgb),
    ]
    contents, expected_images = zip(*cases)
    for actual, expected in zip(decoded(spark, contents), expected_images, strict=True):
        np.testing.assert_array_equal(actual, expected)


def test_decoder_is_available_in_new_session_with_artifact_isolation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.artifact.isolation.enabled", True)
    metadata_df = pictures.describe_files(
        create_files_df(session, [png(generate_noise_image(1))])
    )
    assert_rows_equal(
        metadata_df.select("readable", "height", "width"), [(True, 9, 13)]
    )


def test_jpeg_pixels_match_reference_decoder(spark, jpegs):
    contents, expected_images = zip(*jpegs)
    for actual, expected in zip(decoded(spark, contents), expected_images, strict=True):
        abs_error = np.abs(actual.astype(int) - expected)
        assert abs_error.max() <= 3 and abs_error.mean() < 0.5


@pytest.mark.parametrize("progressive", [False, True])
def test_decodes_subsampled_and_progressive_jpegs(spark, progressive):
    rgb = np.dstack([*np.mgrid[0:160:4, 0:200:4], np.full((40, 50), 90)]).astype(
        np.uint8
    )
    content = encode_subsampled_jpeg(spark, rgb, progressive)
    complete, truncated = decoded(spark, [content, content[:-40]])
    assert np.abs(complete.astype(int) - rgb).mean() < 3
    assert truncated is None


def test_decoder_ignores_icc_profile(spark, jpegs):
    awt_color = spark._jvm.java.awt.color
    profile = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    content = next(
        content for content, rgb in jpegs if (rgb[..., 0] != rgb[..., 2]).any()
    )

    def embed_profile(profile_bytes):
        payload = b"ICC_PROFILE\0\1\1" + profile_bytes
        return (
            content[:20]
            + struct.pack(">HH", 0xFFE2, len(payload) + 2)
            + payload
            + content[20:]
        )

    untagged, *tagged = decoded(
        spark, [content, embed_profile(profile), embed_profile(b"nonsense")]
    )
    for image in tagged:
        np.testing.assert_array_equal(image, untagged)


def test_file_truncated_at_any_offset_is_unreadable(spark, jpegs):
    contents = [
        png(generate_noise_image(3)),
        min((content for content, _ in jpegs), key=len),
        jpegs[0][0],
    ]
    truncated = [
        content[:length] for content in contents for length in range(len(content))
    ]
    assert all(image is None for image in decoded(spark, truncated))


def test_corrupted_and_malformed_files_are_unreadable(spark, jpegs):
    png_bytes = png(generate_noise_image(4))
    jpeg_bytes = jpegs[0][0]
    bit_flipped = png_bytes[:60] + bytes([png_bytes[60] ^ 1]) + png_bytes[61:]
    size_offset = jpeg_bytes.index(b"\xff\xc0") + 5
    oversized = (
        jpeg_bytes[:size_offset]
        + struct.pack(">HH", 25_000, 25_000)
        + jpeg_bytes[size_offset + 4 :]
    )
    truncated_scan = jpeg_bytes[:-30] + b"\xff\xd9"
    assert (
        decoded(spark, [bit_flipped, oversized, truncated_scan, b"GIF89a" + bytes(40)])
        == [None] * 4
    )


def test_decodes_256_megapixel_image_in_strips(spark):
    grey_levels = (np.arange(16_000) // 64).astype(np.uint8)
    content = png(np.broadcast_to(grey_levels[:, None, None], (16_000, 16_000, 1)))
    metadata_df = pictures.describe_files(create_files_df(spark, [content])).drop(
        "file_path"
    )
    assert_rows_equal(
        metadata_df, [(True, "png", 16_000, 16_000, *[grey_levels.mean()] * 3)]
    )
    (downsampled,) = decoded(spark, [content], 224)
    np.testing.assert_array_equal(
        downsampled[:, 0, 0], grey_levels[(2 * np.arange(224) + 1) * 8_000 // 224]
    )


def make_solid_four_channel_jpeg(levels, transform):
    """Build a JPEG with one constant 8 x 8 block per channel, using minimal coding tables."""

    def make_segment(marker, payload):
        return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload

    bits = ""
    for dc_value in (level - 128 for level in levels):
        size = abs(dc_value).bit_length()
        bits += f"{size:04b}{(dc_value - (dc_value < 0)) % 2**size:0{size}b}0"
    bits += "1" * (-len(bits) % 8)
    channels = range(1, 5)
    parts = [
        b"\xff\xd8",
        make_segment(0xEE, b"Adobe" + struct.pack(">HHHB", 100, 0, 0, transform)),
        make_segment(0xDB, bytes([0] + [8] * 64)),
        make_segment(
            0xC0,
            bytes([8, 0, 8, 0, 8, 4, *(n for c in channels for n in (c, 0x11, 0))]),
        ),
        make_segment(0xC4, bytes([0x00, 0, 0, 0, 9, *[0] * 12, *range(9)])),
        make_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
        make_segment(
            0xDA, bytes([4, *(n for c in channels for n in (c, 0)), 0, 63, 0])
        ),
        int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0"),
        b"\xff\xd9",
    ]
    return b"".join(parts)


def test_cmyk_and_ycck_jpegs_are_converted_to_rgb(spark):
    cmyk = make_solid_four_channel_jpeg([255, 100, 0, 204], transform=0)
    ycck = make_solid_four_channel_jpeg([76, 85, 255, 255], transform=2)
    orange, cyan = decoded(spark, [cmyk, ycck])
    np.testing.assert_array_equal(orange, np.broadcast_to([204, 80, 0], (8, 8, 3)))
    np.testing.assert_allclose(cyan, np.broadcast_to([0, 255, 255], (8, 8, 3)), atol=1)


def test_decoder_downsampling_does_not_change_resize_output(spark):
    originals = [
        generate_noise_image(5, *shape)
        for shape in [(225, 224), (700, 3), (10, 449), (480, 640)]
    ]
    for downsampled, rgb in zip(
        decoded(spark, map(png, originals), 224), originals, strict=True
    ):
        assert max(downsampled.shape) == 224
        np.testing.assert_array_equal(
            pixels.resize(downsampled), brute_force.resize(rgb)
        )


@pytest.mark.parametrize("pool", [1, 3, 4, 56])
@pytest.mark.parametrize(
    "settings",
    [
        None,
        (0, 0, 0, 0, 1, 1, 0),
        (-30, -0.3, 0.3, -0.3, 1.3, 0.7, 1),
        (135, 2, 0, 20, 0.1, 3, 0),
    ],
)
def test_preprocessing_matches_reference_implementation(spark, settings, pool):
    rgb = generate_noise_image(6, 31, 45)
    side = 224 // pool
    unpooled = brute_force.preprocess(rgb, settings)[: side * pool, : side * pool]
    expected = unpooled.reshape(side, pool, side, pool, 3).mean(axis=(1, 3))
    image_df = spark.range(0, 1, 1, 1).select(
        decode(spark, F.lit(png(rgb))).alias("picture"),
        F.lit(settings and list(map(float, settings)))
        .cast("array<double>")
        .alias("settings"),
    )
    actual = prepare_network_input(
        *apply_warps(image_df, pool).toArrow().to_batches(), pool
    )[:, 0]
    assert actual.dtype == np.float32
    np.testing.assert_allclose(actual.transpose(1, 2, 0), expected, atol=1e-4)


def test_warping_is_faster_for_small_images_than_full_size_images(spark):
    def time_warp(side):
        image_col = F.struct(
            F.lit(side).alias("height"),
            F.lit(side).alias("width"),
            F.lit(generate_noise_image(10, side, side).tobytes()).alias("rgb"),
        )
        settings_col = F.expr("array(double(id % 30), 0D, 0D, 0D, 1D, 1D, 0D)")
        images_df = spark.range(0, 1_500, 1, 1).withColumns(
            {"picture": image_col, "settings": settings_col}
        )
        sizes_df = apply_warps(images_df, 7).select(F.length("picture.planes"))
        return min(timeit.repeat(sizes_df.collect, number=1, repeat=3))

    assert 0.5 * time_warp(224) > time_warp(32)


def test_warped_images_are_not_unpacked_row_by_row(monkeypatch):
    monkeypatch.setattr("breedlens.imaging.chunks._planes", None)
    planes = np.random.default_rng(0).random((5, 3, 4, 4), np.float32)
    batch = pa.record_batch(
        {"picture": [{"planes": image.tobytes()} for image in planes]}
    )
    np.testing.assert_array_equal(
        prepare_network_input(batch[1:4], 56), planes[1:4].transpose(1, 0, 2, 3)
    )


def test_external_model_loads_once_per_task_and_receives_preprocessed_images(spark):
    def load_model():
        load_count.add(1)
        return lambda batch: batch[:, :1, :2]

    load_count = spark.sparkContext.accumulator(0)
    rgb = generate_noise_image(8, 224, 224)[:3]
    images_df = pictures.decode_files(create_files_df(spark, [png(rgb)] * 40)).coalesce(
        1
    )
    features_df = with_external_model(images_df, load_model, "features").select(
        "features"
    )
    assert_rows_equal(features_df, [((rgb[0, :2] / 255).ravel().tolist(),)] * 40, 1e-6)
    assert load_count.value == 1


def test_rechunk_ignores_input_batch_boundaries():
    batch = pa.record_batch({"n": range(11)})
    chunks = rechunk([batch[:1], batch[1:1], batch[1:3], batch[3:]], 4)
    assert [chunk["n"].to_pylist() for chunk in chunks] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10],
    ]
