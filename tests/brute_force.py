"""Brute-force, single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import regex

from forumpulse.plans.training_sql import TRAINING_SET
from tests.comparing import query_duckdb

_WORD_CHARACTER_PATTERN = regex.compile(r"[\p{L}\p{N}_]")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def first_per_id(rows: Sequence[dict]) -> list[dict]:
    return list(
        {
            row["id"]: row for row in sorted(rows, key=lambda row: -row["fetch_no"])
        }.values()
    )


def items(data_dir: str, kind: str) -> list[dict]:
    return first_per_id(read_table_rows(data_dir, f"feed_{kind}"))


def comments(data_dir: str) -> list[dict]:
    return [row for row in items(data_dir, "comments") if row["body"] is not None]


def get_expected_published(data_dir: str, kind: str) -> list[dict]:
    """Return the deliveries that the ingest job should publish."""
    subscribed = {
        row["subreddit"].strip(" ").lower()
        for row in read_table_rows(data_dir, "subscriptions")
        if row["kind"] == kind
    }
    offsets = {
        (row["kind"], row["subreddit"]): row["last_created_ms"]
        for row in read_table_rows(data_dir, "stored_offsets")
    }

    def should_publish(row: dict) -> bool:
        offset = offsets.get((kind, row["subreddit"]))
        is_new = offset is None or row["created_utc"] * 1000 > offset
        return bool(subscribed & {"all", row["subreddit"].lower()}) and is_new

    return first_per_id(
        [
            row
            for row in read_table_rows(data_dir, f"feed_{kind}")
            if should_publish(row)
        ]
    )


def tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower())


def terms(text: str) -> list[str]:
    return [token for token in tokens(text) if len(token) > 1]


def mentions(text: str, names: set[str]) -> list[str]:
    candidates = [name for name in names if name and name in text]
    matches, position = [], 0
    while position < len(text):
        matches_at_position = [
            name
            for name in candidates
            if text.startswith(name, position)
            and not _WORD_CHARACTER_PATTERN.search(
                text[:position][-1:] + text[position + len(name) :][:1]
            )
        ]
        if matches_at_position:
            matches.append(max(matches_at_position, key=len))
        position += len(matches[-1]) if matches_at_position else 1
    return matches


def matches_search(search: dict, document: dict, fields: Sequence[str]) -> bool:
    query_tokens = set(tokens(search["query_text"]))
    created = document["created_utc"]
    return (
        (
            not query_tokens
            or any(
                query_tokens.intersection(tokens(document[field])) for field in fields
            )
        )
        and search["subreddit"] in (None, document["subreddit"])
        and (
            search["from_ts"] is None
            or (created is not None and search["from_ts"] <= created)
        )
        and (
            search["to_ts"] is None
            or (created is not None and created < search["to_ts"])
        )
    )


def best(counts: Counter, top_n: int = 10) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:top_n]


class ReferenceModel:
    """Reference logistic regression that finds the exact minimum of the classifier's objective using Newton-CG."""

    def __init__(
        self,
        texts: Sequence[str],
        scores: Sequence[float],
        c: float = 1.0,
        multinomial: bool = False,
    ):
        doc_frequencies = Counter(term for text in texts for term in set(terms(text)))
        self.idf = {
            term: math.log((1 + len(texts)) / (1 + doc_freq)) + 1
            for term, doc_freq in doc_frequencies.items()
        }
        self.column = {
            term: index for index, term in enumerate(["(intercept)", *self.idf])
        }
        self.classes = sorted(set(scores))
        self._c = c
        self._features = self._sparse(texts)
        self._truth = np.equal.outer(scores, self.classes).astype(float)
        self._penalised = np.minimum(np.arange(len(self.column)), 1)[:, None]
        self._free = np.ones(len(self.classes)) if multinomial else np.array([0.0, 1.0])
        self.weights = np.zeros((len(self.column), len(self.classes)))
        for _ in range(12):
            self.weights -= self._newton_step()

    def _sparse(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        entries = []
        for row, text in enumerate(texts):
            tfidf = {
                term: count * self.idf[term]
                for term, count in Counter(terms(text)).items()
                if term in self.idf
            }
            norm = math.hypot(*tfidf.values())
            entries += [(row, 0, 1.0)] + [
                (row, self.column[term], value / norm) for term, value in tfidf.items()
            ]
        return tuple(map(np.array, zip(*entries, strict=True)))

    @staticmethod
    def _times(
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
        matrix: np.ndarray,
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(row_indices, values * column[col_indices])
                for column in matrix.T
            ],
            axis=1,
        )

    def _softmax(
        self, features: tuple[np.ndarray, ...], weights: np.ndarray
    ) -> np.ndarray:
        exp_logits = np.exp(self._times(*features, weights))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _newton_step(self) -> np.ndarray:
        rows, columns, values = self._features
        probs = self._softmax(self._features, self.weights)

        def backpropagate(per_row: np.ndarray, per_weight: np.ndarray) -> np.ndarray:
            return (
                self._c * self._times(columns, rows, values, per_row)
                + self._penalised * per_weight
            ) * self._free

        residual = backpropagate(probs - self._truth, self.weights)
        step = np.zeros_like(residual)
        direction = residual
        while (squared_norm := np.sum(residual**2)) > 1e-16:
            weighted_delta = probs * self._times(rows, columns, values, direction)
            hessian_product = backpropagate(
                weighted_delta - probs * weighted_delta.sum(axis=1, keepdims=True),
                direction,
            )
            step_size = squared_norm / np.sum(direction * hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + np.sum(residual**2) / squared_norm * direction
        return step

    def objective(self, weights: np.ndarray) -> float:
        loss = -np.sum(self._truth * np.log(self._softmax(self._features, weights)))
        return self._c * loss + np.sum(self._penalised * weights**2) / 2

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        return self._softmax(self._sparse(texts), self.weights)

    def importance(self, texts: Sequence[str]) -> np.ndarray:
        return self.probabilities(texts)[:, 1]


def examples(data_dir: str) -> list[dict]:
    return sorted(query_duckdb(data_dir, TRAINING_SET), key=lambda row: row["row_no"])


def fit_reference_model(rows: Sequence[dict], **options) -> ReferenceModel:
    return ReferenceModel(
        [row["text"] for row in rows], [row["score"] for row in rows], **options
    )


@cache
def importance_model(data_dir: str) -> ReferenceModel:
    return fit_reference_model(examples(data_dir))


# Maximum absolute difference between a fitted model's probability and the reference model's.
TOLERANCE = 0.002


def is_count_within_tolerance(
    important_count: int, probabilities: Sequence[float]
) -> bool:
    """Return whether a model within the tolerance could classify ``important_count`` of the texts as important."""
    margins = np.asarray(probabilities) - 0.5
    return (
        np.sum(margins > TOLERANCE) <= important_count <= np.sum(margins >= -TOLERANCE)
    )
