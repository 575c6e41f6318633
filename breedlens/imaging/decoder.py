"""Java UDFs for JPEG and PNG decoding and augmentation warps, run in the executor JVMs.

Spark's ``image`` source only reads files, not binary columns, and accepts truncated JPEGs.
``RgbDecoder.java`` exposes the same JVM codecs as a SQL function, and ``Warper.java`` handles the
per-pixel operations that are slow in NumPy. Both are compiled on first use with Spark's bundled
Janino compiler, so there is nothing to build or install.
"""

from __future__ import annotations

from importlib.resources import files
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from breedlens.imaging.pixels import IMAGE_SIZE
from breedlens.runtime import once_per_session, write_shared_archive

IMAGE_SCHEMA = "format string, height int, width int, rgb binary"
MEAN_COLOUR_SCHEMA = (
    "image_format string, height int, width int, "
    "mean_red double, mean_green double, mean_blue double"
)
FULL_SIZE = 2**31 - 1

# SQL function name -> (Java class, return type).
_JAVA_UDFS = {
    "breedlens_decode": ("breedlens.RgbDecoder", IMAGE_SCHEMA),
    "breedlens_means": ("breedlens.RgbDecoder$Means", MEAN_COLOUR_SCHEMA),
    "breedlens_warp": ("breedlens.Warper", "binary"),
}
_compile_cache: WeakKeyDictionary[SparkContext, tuple[str, dict]] = WeakKeyDictionary()


def _compile_udfs(spark: SparkSession) -> tuple[str, dict]:
    """Compile the UDFs into a JAR in the shared folder and return its URI and classes by name."""
    jar_entries, classes = {}, {}
    for source_file in ("RgbDecoder.java", "Warper.java"):
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(files(__package__).joinpath(source_file).read_text("utf-8"))
        for name, bytecode in compiler.getBytecodes().items():
            jar_entries[name.replace(".", "/") + ".class"] = bytes(bytecode)
            classes[name] = compiler.getClassLoader().loadClass(name)
    return write_shared_archive(spark, ".jar", jar_entries), classes


@once_per_session
def _register_udfs(spark: SparkSession) -> None:
    if spark.sparkContext not in _compile_cache:
        _compile_cache[spark.sparkContext] = _compile_udfs(spark)
    jar_uri, classes = _compile_cache[spark.sparkContext]
    spark.sql(f'ADD JAR "{jar_uri}"')
    java_session = spark._jsparkSession
    for name, (java_class, return_ddl) in _JAVA_UDFS.items():
        return_type = java_session.parseDataType(DataType.fromDDL(return_ddl).json())
        java_session.udf().register(
            name, classes[java_class].newInstance(), return_type
        )


def decode(spark: SparkSession, content: Column, max_side: int = FULL_SIZE) -> Column:
    """Decode ``content`` to an ``IMAGE_SCHEMA`` struct, or null if not a complete JPEG or PNG.

    ``rgb`` holds 8-bit values in (height, width, channel) order. Greyscale, indexed and CMYK images
    are converted to RGB, and alpha is dropped. Any side longer than ``max_side`` is downsampled to
    that length with nearest-neighbour interpolation.
    """
    _register_udfs(spark)
    return F.call_function("breedlens_decode", content, F.lit(max_side))


def mean_colour(spark: SparkSession, content: Column) -> Column:
    """Compute channel means (``MEAN_COLOUR_SCHEMA``) of all decoded pixels without storing them."""
    _register_udfs(spark)
    return F.call_function("breedlens_means", content, F.lit(FULL_SIZE))


def warp(spark: SparkSession, image: Column, settings: Column, pool: int = 1) -> Column:
    """Warp ``image`` where ``settings`` is not null, replacing its ``rgb`` data with ``planes``.

    ``planes`` holds the float output of ``pixels.preprocess``, with the warp applied before pooling.
    """
    _register_udfs(spark)
    udf_input = F.struct(image.alias("picture"), settings.alias("settings"))
    planes = F.call_function(
        "breedlens_warp", udf_input, F.lit(IMAGE_SIZE), F.lit(pool)
    )
    unwarped_rgb = F.when(settings.isNull(), image["rgb"])
    return image.withField("planes", planes).withField("rgb", unwarped_rgb)
