"""Lexical path normalisation and matching, without accessing the filesystem."""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from breedlens.schemas import InputError

# Supported image file extensions (case-sensitive).
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")


def _resolve_parent_segments(path: Column, is_abs: Column) -> Column:
    """Collapse each '..' with its preceding segment. Only relative paths keep a leading '..'."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        is_parent_ref = segment == ".."
        can_pop = F.try_element_at(acc, F.lit(-1)) != ".."
        return (
            F.when(is_parent_ref & can_pop, F.slice(acc, 1, F.size(acc) - 1))
            .when(is_parent_ref & is_abs, acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    return F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), merge_segment),
        "/",
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _wrap_in_slashes(path: Column) -> Column:
    return F.concat(F.lit("/"), path, F.lit("/"))


def _is_absolute(path: Column) -> Column:
    return F.substring(path, 1, 1).isin("/", "\\")


def _dot_if_empty(path: Column) -> Column:
    return F.regexp_replace(path, r"\A\z", ".")


def clean_path(path: Column) -> Column:
    """Normalise a path: convert backslashes, resolve '.' and '..', and remove redundant slashes.

    Case, spaces and Unicode are preserved. An empty result becomes '.'. Only the few paths that
    contain '..' are split into segments.
    """
    is_abs = _is_absolute(path)
    collapsed = F.regexp_replace(
        _wrap_in_slashes(_replace(path, "\\", "/")), r"/(?:\.?/)++", "/"
    )
    body = F.btrim(collapsed, F.lit("/"))
    resolved = F.when(
        path.contains(".."), _resolve_parent_segments(body, is_abs)
    ).otherwise(body)
    return _dot_if_empty(F.concat(F.when(is_abs, "/").otherwise(""), resolved))


def _split_path(working_folder: str) -> list[str]:
    if not working_folder.startswith("/"):
        raise InputError(f"the working folder must be absolute, not {working_folder!r}")
    return [
        segment for segment in posixpath.normpath(working_folder).split("/") if segment
    ]


def _as_prefix(segments: list[str]) -> str:
    return "/" + "".join(f"{segment}/" for segment in segments)


def absolute_path(path: Column, working_folder: str) -> Column:
    """Return the normalised absolute path, resolving relative paths against ``working_folder``."""
    prefix = F.when(_is_absolute(path), "").otherwise(
        _as_prefix(_split_path(working_folder))
    )
    return clean_path(F.concat(prefix, path))


def relative_path(abs_path: Column, working_folder: str) -> Column:
    """Make a normalised absolute path relative to ``working_folder``, matching whole segments."""
    segments = _split_path(working_folder)
    # A normalised path never contains '//', so it can serve as a start marker. The longest common
    # prefix is replaced first, which removes the marker so that shorter prefixes can't match.
    path = _replace(_wrap_in_slashes(abs_path), "///", "//")
    for depth in range(len(segments), -1, -1):
        path = _replace(
            path, "/" + _as_prefix(segments[:depth]), "../" * (len(segments) - depth)
        )
    return _dot_if_empty(F.rtrim(path, F.lit("/")))


def has_image_extension(path: Column) -> Column:
    return reduce(or_, (path.endswith(extension) for extension in IMAGE_EXTENSIONS))


def folder_prefix(folder: str) -> str:
    """Return the prefix shared by all normalised paths under ``folder``."""
    folder = posixpath.normpath(folder.replace("\\", "/"))
    return "" if folder == "." else folder.rstrip("/") + "/"


def is_direct_child(path: Column, folder: str) -> Column:
    """Check if a normalised path is directly under ``folder``. The prefix filter is pushed down."""
    prefix = folder_prefix(folder)
    return path.startswith(prefix) & (F.locate("/", path, len(prefix) + 1) == 0)
