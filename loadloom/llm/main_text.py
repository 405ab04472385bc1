"""Extract a web page's main content by labelling leaf blocks with a conditional random field (CRF).

The CRF is trained on labelled pages. If no labels are supplied, they are derived from pages with
semantic markup. Each page yields two training examples, one with that markup stripped, so the
model also generalizes to pages built entirely from nested ``div`` elements.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from loadloom.llm.corpus import limit_arrow_batch_size, whole_text
from loadloom.llm.crf import Crf
from loadloom.llm.html_blocks import (
    CONTENT_TAGS,
    BOILERPLATE_TAGS,
    TextBlock,
    leaf_blocks,
)

# Prior weights, which also apply to features unseen in training. Markup features are weighted
# heavily so that they still dominate on layouts missing from the sample.
PRIOR_MODEL = Crf(
    {
        "furniture": -12.0,
        "inside content": 12.0,
        "outside content": -12.0,
        "unmarked": -2.0,
        "among most text": 2.0,
        "beside headline": 1.5,
        "links=4": -3.0,
        "links=3": -2.0,
        "sentence end": 0.5,
        "tag=p": 1.0,
        "tag=h1": 1.0,
    },
    transitions=((0.5, -0.5), (-0.5, 0.5)),
)
_PENALTY = 20.0
_SEMANTIC_TAGS = CONTENT_TAGS | BOILERPLATE_TAGS
_EXAMPLE_SCHEMA = "features array<array<string>>, labels array<boolean>"


def with_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add ``text``: the ``html`` blocks classified as content, one per line, in document order.

    The text is empty for null pages and pages with no content blocks. No shuffle is required.
    """

    def extract_text(html: str) -> str:
        blocks = leaf_blocks(html)
        predictions = model.decode(_extract_features(blocks))
        return "\n".join(
            block.text for block, is_content in zip(blocks, predictions) if is_content
        )

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(html.as_py()) for html in html_batch], pa.string()
        )

    return limit_arrow_batch_size(pages).withColumn(
        "text", extract_text_udf(whole_text("html"))
    )


def train(pages: DataFrame, label_col: str | None = None, max_pages: int = 300) -> Crf:
    """Fit the CRF on up to ``max_pages`` whole pages, sampled by hash.

    ``label_col`` holds each page's expected blocks, one per line, and is null for unlabelled rows.
    If it is omitted, labels are derived from pages with an ``article`` or ``main`` element.
    Pages are deduplicated. If there are no labelled pages, the result is the prior model.
    """
    if label_col:
        labelled_pages = (
            pages.select(whole_text("html"), label_col).toDF("html", "wanted").dropna()
        )
    else:
        semantic_pages = pages.where(col("html").rlike(r"<(?i:article|main)[\s>]"))
        labelled_pages = semantic_pages.select(
            whole_text("html").alias("html"), lit("").alias("wanted")
        )
    key = xxhash64("html", "wanted")
    sampled_keys = (
        labelled_pages.select(key.alias("key"))
        .distinct()
        .orderBy("key")
        .limit(max_pages)
    )
    sample = labelled_pages.where(
        key.isin([row.key for row in sampled_keys.collect()])
    ).distinct()

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            if blocks := leaf_blocks(page["html"]):
                labels = _label_blocks(blocks, page["wanted"] if label_col else None)
                features = [
                    _extract_features(blocks),
                    _extract_features(
                        [_strip_semantic_markup(block) for block in blocks]
                    ),
                ]
                yield pa.record_batch(
                    {"features": features, "labels": [labels, labels]}
                )

    return PRIOR_MODEL.fit(
        sorted(sample.mapInArrow(to_examples, _EXAMPLE_SCHEMA).collect()), _PENALTY
    )


def _label_blocks(blocks: Sequence[TextBlock], expected_text: str | None) -> list[bool]:
    if expected_text is None:
        return [region == "inside content" for region in _classify_regions(blocks)]
    expected_lines = {" ".join(line.split()) for line in expected_text.split("\n")}
    return [block.text in expected_lines for block in blocks]


def _classify_regions(blocks: Sequence[TextBlock]) -> list[str]:
    """Assign each block a region based on the strongest content marker on the page."""
    max_content_level = max(
        (b.context.content for b in blocks if not b.context.furniture), default=0
    )

    def classify_block(block: TextBlock) -> str:
        if block.context.furniture:
            return "furniture"
        if not max_content_level:
            return "unmarked"
        return (
            "inside content"
            if block.context.content == max_content_level
            else "outside content"
        )

    return [classify_block(block) for block in blocks]


def _extract_features(blocks: Sequence[TextBlock]) -> list[list[str]]:
    length_by_parent, features = Counter(), []
    for text, link_density, context in blocks:
        length_by_parent[context.parent] += (
            len(text) * (1 - link_density) * (not context.furniture)
        )
    largest_parent = max(length_by_parent, key=length_by_parent.get, default=None)
    headline_parents = {
        block.context.parent for block in blocks if block.context.block_tag == "h1"
    }
    for index, ((text, link_density, context), region) in enumerate(
        zip(blocks, _classify_regions(blocks))
    ):
        flags = {
            "among most text": context.parent == largest_parent,
            "beside headline": context.parent in headline_parents,
            "sentence end": text[-1] in ".!?…。",
            "copyright": "©" in text,
            "first": index == 0,
            "last": index == len(blocks) - 1,
        }
        features.append(
            [
                region,
                f"tag={context.block_tag}",
                f"parent={context.parent_tag}",
                f"length={min(len(text).bit_length(), 10)}",
                f"links={round(4 * link_density)}",
                *(f"under={tag}" for tag in sorted(context.ancestors)),
                *(name for name, is_set in flags.items() if is_set),
            ]
        )
    return features


def _strip_semantic_markup(block: TextBlock) -> TextBlock:
    """Replace the block's semantic tags with ``div`` and clear its content and boilerplate markers."""

    def replace_semantic_tag(tag: str) -> str:
        return "div" if tag in _SEMANTIC_TAGS else tag

    context = block.context._replace(
        block_tag=replace_semantic_tag(block.context.block_tag),
        parent_tag=replace_semantic_tag(block.context.parent_tag),
        ancestors=frozenset(map(replace_semantic_tag, block.context.ancestors)),
        content=0,
        furniture=0,
    )
    return block._replace(context=context)
