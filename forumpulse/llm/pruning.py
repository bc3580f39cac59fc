"""Prune low-importance DOM subtrees from a page using its site's style tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from forumpulse.llm.dom import ARTICLE, FURNITURE, Element, Page

# The more styles a node has, the more weight its own presentation score gets relative to its descendants.
_ATTENUATION = 0.9
# Allows the article to be located by text length when all pages of a site are identical.
_MIN_WEIGHT = 1e-6
# If the markup declares no article, the body is the smallest subtree with this fraction of the page's text score.
_ARTICLE_SHARE = 0.8


@dataclass(frozen=True)
class NodeImportance:
    """A node's number of ``styles`` and the variability of its ``presentation`` and ``content``, each from 0 to 1."""

    styles: float = 1
    presentation: float = 1
    content: float = 1


def main_text(
    page: Page,
    nodes: Mapping[int, NodeImportance],
    threshold: float,
    trust_markup: bool,
) -> str:
    """Extract the article text, pruning subtrees whose importance is below ``threshold`` times that of the core.

    The core is the element with the highest direct text score (text length weighted by importance). Unnamed
    paragraphs, lists and tables are pruned only with their container, because an article may legitimately repeat text
    from other pages. Content alongside the article body, such as a lead or an extra section, is retained if it meets
    the threshold itself and is not a separate article.
    """
    boilerplate = _find_boilerplate(page) if trust_markup else set()
    own_chars = defaultdict(int)
    own_scores = defaultdict(float)
    for block in page.blocks:
        if block.element not in boilerplate:
            weight = (
                nodes[block.element.node].content * (1 - block.link_share) + _MIN_WEIGHT
            )
            own_chars[block.element] += len(block.text)
            own_scores[block.element] += len(block.text) * weight
    importance, scores = _composite_importance(page, nodes, own_chars, own_scores)

    direct_scores = defaultdict(float)
    for element, score in own_scores.items():
        direct_scores[element.parent if element.holds_text else element] += score
    articles = [
        el
        for el in page.elements
        if trust_markup and el.role == ARTICLE and el not in boilerplate
    ]
    scope = max(articles, key=scores.__getitem__, default=page.elements[0])
    body = (
        _find_declared_body(scope, scores)
        if articles
        else _find_densest_subtree(page, scores, importance, threshold)
    )

    in_scope = _subtree(scope)
    in_body = _subtree(body)
    body_ancestors = set(body.lineage()[1:])
    core = max(in_body, key=direct_scores.__getitem__)
    min_importance = threshold * importance[core] - 2 * _MIN_WEIGHT
    excluded = boilerplate | {
        el for el in in_scope if el.tag == body.tag == "article"
    }.difference(in_body)
    retained = set(core.lineage()).intersection(in_scope)
    for element in in_scope:
        is_container = element.name or element.tag in (
            "div",
            "section",
            "header",
            "footer",
            "nav",
            "aside",
        )
        is_prunable = is_container or element.parent in body_ancestors
        if (
            element.parent in retained
            and element not in excluded
            and (importance[element] >= min_importance or not is_prunable)
        ):
            retained.add(element)
    # Evaluate text directly inside the body's ancestors by its own score, excluding the body's contribution.
    retained -= {
        element
        for element in body_ancestors
        if own_scores[element] < min_importance * own_chars[element]
    }
    return "\n".join(block.text for block in page.blocks if block.element in retained)


def _subtree(root: Element) -> list[Element]:
    """Return an element and its descendants in breadth-first order."""
    elements = [root]
    for element in elements:
        elements.extend(element.children)
    return elements


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that the markup identifies as boilerplate.

    Variability alone cannot detect comments and ads, because they vary as much as articles do.
    """
    article_ancestors = set()
    for element in reversed(page.elements):
        if element.role == ARTICLE or element in article_ancestors:
            article_ancestors.add(element.parent)
    boilerplate = set()
    for element in page.elements:
        is_wrapper_form = element.tag == "form" and element in article_ancestors
        if element.parent in boilerplate or (
            element.role == FURNITURE and not is_wrapper_form
        ):
            boilerplate.add(element)
    return boilerplate


def _composite_importance(
    page: Page,
    nodes: Mapping[int, NodeImportance],
    own_chars: defaultdict,
    own_scores: defaultdict,
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Compute each subtree's composite importance and total text score.

    Composite importance is a weighted average of the element's presentation score and the importance of its contents.
    """
    chars = own_chars.copy()
    scores = own_scores.copy()
    weighted_sums = own_scores.copy()
    importance = {}
    for element in reversed(page.elements):
        node = nodes[element.node]
        weight = _ATTENUATION ** (node.styles - 1)
        importance[element] = (1 - weight) * node.presentation + weight * weighted_sums[
            element
        ] / max(chars[element], 1)
        chars[element.parent] += chars[element]
        scores[element.parent] += scores[element]
        weighted_sums[element.parent] += importance[element] * chars[element]
    return importance, scores


def _find_declared_body(scope: Element, scores: Mapping[Element, float]) -> Element:
    """Select the body from the article-role elements that hold over half of the text score of ``scope``.

    Prefer the outermost ``<article>``, then the innermost candidate, and fall back to ``scope``.
    """
    candidates = [
        element
        for element in _subtree(scope)
        if element.role == ARTICLE and 2 * scores[element] > scores[scope]
    ]
    return next(
        (element for element in candidates if element.tag == "article"),
        candidates[-1] if candidates else scope,
    )


def _find_densest_subtree(
    page: Page,
    scores: Mapping[Element, float],
    importance: Mapping[Element, float],
    threshold: float,
) -> Element:
    """Return the smallest container that holds most of the page's text score and its headline, if any."""
    root = page.elements[0]
    headlines = (
        el
        for el in page.elements
        if el.tag == "h1" and scores[el] and importance[el] >= threshold
    )
    headline = next(headlines, None)
    candidates = reversed(headline.lineage()) if headline else page.elements
    min_score = _ARTICLE_SHARE * scores[root]
    return [
        root,
        *(el for el in candidates if not el.holds_text and scores[el] > min_score),
    ][-1]
