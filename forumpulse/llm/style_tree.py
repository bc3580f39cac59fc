"""Extract the main text of web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). The DOM trees of a
host's pages are merged by element path. A node is important if its presentation (the sequence of its children) or
its content (its text blocks) varies across pages, whereas a site's boilerplate is the same on every page.

The merged tree is a table with one row per node, built by aggregation so that no task has to load all of a host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forumpulse.llm.arrays import Batches, sliced
from forumpulse.llm.corpus import attach, store
from forumpulse.llm.dom import Page
from forumpulse.llm.pruning import NodeImportance, main_text
from forumpulse.operators.joins import lookup

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OBSERVATIONS_SCHEMA = "page bigint, node bigint, feature bigint, chars bigint"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined with newlines in page order. A subtree is pruned if its importance is below ``threshold`` times
    that of the page's core content. With ``trust_markup``, elements marked as menus, ads, comments, etc. get zero
    importance, and extraction is limited to a marked article. This handles dynamic boilerplate and single-page sites.

    Null or empty HTML yields empty text. A page without a host is treated as its own site. Duplicate rows count once
    in the tree and all get the same text. Ids are passed through, including nulls.
    """
    df = pages.selectExpr(
        "CAST(page_id AS bigint)", "CAST(url AS string)", "coalesce(html, '') AS html"
    )
    df = df.withColumn("page", F.xxhash64("page_id", "url", "html"))
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    df = df.withColumn("site", F.nvl2(host, F.xxhash64(host), F.col("page")))

    observations = store(
        df.select("page", "site", "html")
        .mapInArrow(_extract_observations, _OBSERVATIONS_SCHEMA)
        .distinct()
    )
    tree = store(_compute_node_importance(observations))
    nodes = lookup(
        observations.where("chars = 0").select("page", "node").distinct(),
        tree,
        ["node"],
        "left",
    )
    sorted_nodes_sql = "sort_array(collect_list(struct(node, coalesce(importance, array(1F, 1F, 1F)) AS importance)))"
    importance_by_page = nodes.groupBy("page").agg(
        F.expr(f"{sorted_nodes_sql}.importance AS nodes")
    )

    extract_text = partial(_extract_text_batches, threshold, trust_markup)
    joined = attach(
        df, store(importance_by_page, replacing=[observations, tree]), "page", "inner"
    )
    texts = joined.mapInArrow(extract_text, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _compute_node_importance(observations: DataFrame) -> DataFrame:
    """Compute the :class:`NodeImportance` fields for each node that appears on multiple pages.

    Entropies use the node's page count as the log base. Presentation is the entropy of the node's styles. Content is
    one minus the entropy of a block's distribution over pages, as a length-weighted average over distinct blocks.
    """
    features = observations.groupBy("node", "feature", "chars").agg(
        F.count("*").alias("pages")
    )
    nodes = features.groupBy("node").agg(
        F.expr("sum(pages) FILTER (WHERE chars = 0) AS pages"),
        F.expr("count_if(chars = 0) AS styles"),
        F.expr("sum(pages * ln(pages)) FILTER (WHERE chars = 0) AS style_logs"),
        F.expr("coalesce(try_divide(sum(chars * ln(pages)), sum(chars)), 0) AS spread"),
    )
    scores_sql = (
        "array(styles, 1 - style_logs / pages / ln(pages), 1 - spread / ln(pages))"
    )
    return nodes.where("pages > 1").selectExpr(
        "node", f"transform({scores_sql}, x -> float(round(x, 3))) AS importance"
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, batch["html"].to_pylist(), batch["site"].to_pylist())


def _extract_observations(batches: Batches) -> Batches:
    """Yield a row per element style (``chars`` = 0) and text block, stripping digits to ignore dates and counters."""
    for batch in sliced(batches, "html"):
        rows = set()
        for page_key, page in zip(batch["page"].to_pylist(), _parse_pages(batch)):
            for element in page.elements:
                rows.add(
                    (
                        page_key,
                        element.node,
                        hash(tuple([child.node for child in element.children])),
                        0,
                    )
                )
            for block in page.blocks:
                normalized = block.text.encode().translate(None, b"0123456789")
                rows.add(
                    (
                        page_key,
                        block.element.node,
                        xxh3_64_intdigest(normalized) >> 1,
                        len(normalized) + 1,
                    )
                )
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.record_batch(columns, ["page", "node", "feature", "chars"])


def _extract_text_batches(
    threshold: float, trust_markup: bool, batches: Batches
) -> Batches:
    for batch in sliced(batches, "html"):
        texts = []
        for page, importances in zip(_parse_pages(batch), batch["nodes"].to_pylist()):
            node_keys = sorted({element.node for element in page.elements})
            importance_by_node = {
                key: NodeImportance(*values)
                for key, values in zip(node_keys, importances)
            }
            texts.append(main_text(page, importance_by_node, threshold, trust_markup))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
            }
        )
