"""Extract the main text of web pages by removing per-site template boilerplate.

Every element subtree is hashed and counted per host. Subtrees that appear on many of a host's pages form its template.
Frequency counts cannot detect boilerplate that changes with every page, such as adverts and reader comments, so
elements that the markup identifies as boilerplate are removed as well.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
)

from callstrata.llm.batches import iter_texts, slices_by_size
from callstrata.llm.markup import Outline, read_outline
from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import keeps_only_result, materialise

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


@keeps_only_result
def learn_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Return each ``host`` with its ``template``, an array of frequent subtree hashes.

    A subtree must appear on at least ``min_pages`` pages and on at least ``min_share`` of the host's pages. Pages with
    duplicate content count once. Template size is bounded by the host's mean subtrees per page divided by
    ``min_share``, regardless of page count. Pages without a host in their ``url`` are ignored.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, subtrees = [], []
            for outline in map(read_outline, iter_texts(batch["html"])):
                digests.append(
                    xxhash.xxh3_64_digest(
                        "\n".join(outline.blocks[i] for i in outline.content())
                    )
                )
                subtrees.append(list({subtree.digest for subtree in outline.subtrees}))
            columns = [
                batch["host"],
                pa.array(digests, pa.binary()),
                pa.array(subtrees, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["host", "content", "subtrees"])

    valid_pages = _with_host(pages).select("host", "html").dropna()
    hashed = materialise(
        valid_pages.mapInArrow(
            hash_subtrees, "host string, content binary, subtrees array<long>"
        )
    )
    totals = hashed.groupBy("host").agg(count_distinct("content").alias("host_pages"))
    by_subtree = hashed.select(
        "host", "content", explode("subtrees").alias("subtree")
    ).groupBy("host", "subtree")
    recurring = by_subtree.agg(count_distinct("content").alias("pages")).filter(
        col("pages") >= min_pages
    )
    frequent = join_dimension(recurring, totals, "host").filter(
        col("pages") >= min_share * col("host_pages")
    )
    return frequent.groupBy("host").agg(
        sort_array(collect_list("subtree")).alias("template")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``n_template_blocks`` removed for each input row.

    ``templates`` is the output of ``learn_templates`` and is learned from ``pages`` by default. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are separated by a blank line. Null
    HTML produces empty text, and a page with a null URL has no template. Null and duplicate ids pass through. Other
    columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slices_by_size(batch["html"])
        ):
            texts, removed_counts = [], []
            for outline, template in zip(
                map(read_outline, iter_texts(chunk["html"])),
                chunk["template"],
                strict=True,
            ):
                content_blocks = outline.content()
                main_blocks = _exclude_template_blocks(
                    outline, content_blocks, set(template.as_py() or ())
                )
                texts.append(
                    "\n\n".join(outline.blocks[index] for index in main_blocks)
                )
                removed_counts.append(len(content_blocks) - len(main_blocks))
            columns = {
                "text": texts,
                "n_chars": list(map(len, texts)),
                "n_template_blocks": removed_counts,
            }
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], **columns}
            )

    joined = join_dimension(
        _with_host(pages),
        learn_templates(pages) if templates is None else templates,
        "host",
    )
    return joined.mapInArrow(
        extract,
        "page_id long, url string, text string, n_chars long, n_template_blocks long",
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return pages.select(col("page_id").cast("long"), "url", "html", host.alias("host"))


def _exclude_template_blocks(
    outline: Outline, content_blocks: list[int], template: set[int]
) -> list[int]:
    """Return the indices in ``content_blocks`` that are outside every template subtree.

    An article published in several versions also recurs across pages. Plain paragraphs and headings in a marked
    article are therefore preserved, and only containers within it can be removed.
    """
    excluded = set()
    for subtree in reversed(outline.subtrees if content_blocks else []):
        is_article_prose = subtree.is_prose and subtree.blocks.start in outline.article
        spans_content = (
            content_blocks[0] in subtree.blocks and content_blocks[-1] in subtree.blocks
        )
        if subtree.digest in template and not (
            is_article_prose or spans_content or subtree.blocks.start in excluded
        ):
            excluded.update(subtree.blocks)
    return [index for index in content_blocks if index not in excluded]
