"""Parsers for forum exports, where each `line` is a JSON object containing a post and its full comment tree."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import evaluate_once
from tickertalk.functions.numbers import parse_integer, parse_number
from tickertalk.functions.records import (
    NO_JSON_LIMITS,
    parse_json_object,
    parse_boolean,
)
from tickertalk.sources.parsed import ParseResult
from tickertalk.sources.reply_trees import cut_batches


def _parse_text(value: Column) -> Column:
    return value


def _parse_epoch_seconds(value: Column) -> Column:
    return F.floor(parse_number(value))


# Column name -> (source JSON attribute, parser), in table column order.
POST_LAYOUT = {
    "post_id": ("id", _parse_text),
    "title": ("title", _parse_text),
    "author": ("author", _parse_text),
    "text": ("selftext", _parse_text),
    "created": ("created", _parse_epoch_seconds),
    "likes": ("likes", parse_boolean),
    "ups": ("ups", parse_integer),
    "downs": ("downs", parse_integer),
    "score": ("score", parse_integer),
    "url": ("url", _parse_text),
    "thumbnail": ("thumbnail", _parse_text),
    "fullname": ("fullname", _parse_text),
    "gilded": ("gilded", parse_integer),
    "num_comments": ("num_comments", parse_integer),
    "num_reports": ("num_reports", parse_integer),
    "over_18": ("over_18", parse_boolean),
    "sub": ("sub", _parse_text),
}
COMMENT_LAYOUT = {
    "comment_id": ("id", _parse_text),
    "parent_id": ("parent_id", _parse_text),
    "author": ("author", _parse_text),
    "text": ("body", _parse_text),
    "created": ("created", _parse_epoch_seconds),
    "likes": ("likes", parse_boolean),
    "ups": ("ups", parse_integer),
    "downs": ("downs", parse_integer),
    "score": ("score", parse_integer),
}
POST_COLUMNS = list(POST_LAYOUT)
# Post ids are not guaranteed to be unique, so threads use a composite key of id and creation time.
THREAD_KEY = ["post_id", "created"]

_NESTED_START = r'\A[\[{]\s*+(?:[\[\]{}"0-9-]|true|false|null)'


def parse_threads(lines: DataFrame) -> ParseResult:
    """Add the typed `POST_COLUMNS` to each line.

    The rejection reason is `json` if the line is not a single valid JSON object, or `attributes` if it
    is missing an id, a sub or a numeric creation time. Quoted numbers are accepted. Arrays and objects
    in text fields become null.
    """
    parsed_df = lines.withColumn("post", evaluate_once(_parse_post_attributes("line")))
    post = F.col("post")
    missing_required = (
        post["id"].isNull()
        | post["sub"].isNull()
        | _parse_epoch_seconds(post["created"]).isNull()
    )
    reason = F.when(post.isNull(), "json").when(missing_required, "attributes")
    return ParseResult(
        parsed_df,
        reason,
        [*lines.columns, *_build_typed_columns(post, POST_LAYOUT)],
        raw=lines.columns,
    )


def flatten_comments(
    threads: DataFrame, *extra_cols: str, required: Sequence[str] = ("id", "body")
) -> ParseResult:
    """Flatten parsed threads into one row per comment at any depth, with the post's id, sub and `extra_cols`.

    An element missing a `required` attribute, such as a "load more" stub, is rejected with reason `comment`,
    as are its descendants. Each rejected `line` contains only that element. `extra_cols` may include
    `position`, the element's index within its thread in document order. No shuffle is required.
    """
    passthrough_cols = (
        name for name in extra_cols if name not in ("line_id", "position")
    )
    trees = threads.select("line_id", "post_id", "sub", *passthrough_cols, "line")
    flatten_batches = partial(cut_batches, required=required)
    elements = trees.mapInArrow(
        flatten_batches, f"{trees.schema.toDDL()}, position bigint, kept boolean"
    )
    parsed_df = elements.withColumn(
        "comment", F.from_json("line", _build_schema(COMMENT_LAYOUT), NO_JSON_LIMITS)
    )
    comment_id, *attributes = _build_typed_columns(F.col("comment"), COMMENT_LAYOUT)
    typed_cols = [comment_id, "post_id", *attributes, "sub", *extra_cols]
    return ParseResult(
        parsed_df,
        F.when(~F.col("kept"), "comment"),
        typed_cols,
        raw=["line_id", "line"],
    )


def _parse_post_attributes(line_col: str) -> Column:
    """Parse a post's attributes into a struct of strings.

    Spark returns arrays and objects in string fields as raw JSON. If a text field starts like one,
    the line is parsed again to distinguish quoted strings from nested values, which are set to null.
    """
    text_fields = [
        attribute for attribute, parser in POST_LAYOUT.values() if parser is _parse_text
    ]
    variants = F.from_json(
        line_col, ", ".join(f"{name} variant" for name in text_fields), NO_JSON_LIMITS
    )

    def clean_text_fields(post: Column) -> Column:
        looks_nested = {name: post[name].rlike(_NESTED_START) for name in text_fields}

        def nullify_nested(values: Column) -> Column:
            cleaned = post
            for name in text_fields:
                is_nested = looks_nested[name] & ~F.schema_of_variant(
                    values[name]
                ).eqNullSafe("STRING")
                cleaned = cleaned.withField(name, F.when(~is_nested, post[name]))
            return cleaned

        return F.when(
            reduce(or_, looks_nested.values()),
            F.transform(F.array(variants), nullify_nested)[0],
        ).otherwise(post)

    return F.transform(
        F.array(parse_json_object(line_col, _build_schema(POST_LAYOUT))),
        clean_text_fields,
    )[0]


def _build_schema(layout: dict) -> str:
    return ", ".join(f"{attribute} string" for attribute, _ in layout.values())


def _build_typed_columns(attributes: Column, layout: dict) -> list[Column]:
    return [
        parser(attributes[attribute]).alias(name)
        for name, (attribute, parser) in layout.items()
    ]
