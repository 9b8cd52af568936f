"""Lexical operations on slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_path(path: Column) -> Column:
    """Normalize ``path`` to its shortest lexical equivalent, or ``.`` if the result is empty.

    Most paths are already normalized, so a regex fast path avoids splitting them.
    """
    is_absolute = path.startswith("/")

    def apply_segment(segments: Column, segment: Column) -> Column:
        depth = F.size(segments)
        return (
            F.when(segment.isin("", "."), segments)
            .when(segment != "..", F.array_append(segments, segment))
            .when(F.get(segments, depth - 1) != "..", F.slice(segments, 1, depth - 1))
            .when(is_absolute, segments)
            .otherwise(F.array_append(segments, segment))
        )

    def join_segments(segments: Column) -> Column:
        joined = F.array_join(segments, "/")
        return (
            F.when(is_absolute, F.concat(F.lit("/"), joined))
            .when(joined == "", ".")
            .otherwise(joined)
        )

    normalized = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        apply_segment,
        join_segments,
    )
    return F.when(path.rlike(r"\A(?:/[^/.][^/]*)++\z"), path).otherwise(normalized)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def directory_prefix(path: Column) -> Column:
    """Return the path up to and including the last slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def parent_path(path: Column) -> Column:
    """Return the part of the path before the last slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def extension(path: Column) -> Column:
    """Return the base name's final extension, including the dot, or an empty string if it has no dot."""
    name = base_name(path)
    suffix = F.concat(F.lit("."), F.substring_index(name, ".", -1))
    return F.when(name.contains("."), suffix).otherwise("")


def stem(path: Column) -> Column:
    """Return the base name without its extension."""
    name = base_name(path)
    return F.left(name, F.length(name) - F.length(extension(path)))


def is_watched(path: Column, extensions: Column) -> Column:
    """Check whether the path has one of the watched extensions. An empty list matches every path."""
    return (F.size(extensions) == 0) | F.array_contains(extensions, extension(path))
