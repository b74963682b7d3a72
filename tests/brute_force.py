"""Brute-force Python reference implementations for logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime

import numpy as np

from basketry.plans.catalogue_sql import nearest_products_sql
from basketry.plans.purchases_sql import INTERACTION_MATRIX, PRODUCT_CATEGORIES
from basketry.sources.schemas import CUSTOMER_KEY, SOURCE_TABLES
from tests.support import Market, group_records


def parse_csv_records(text: str | None) -> list[list[str]]:
    """Parse CSV text into records, including the header."""
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines) if record]


def _parse_value(text: str, data_type: str) -> object:
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if data_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_file(table: str, text: str | None) -> list[dict | None]:
    """Parse each data record into a typed row, or None if it is invalid."""
    header, *records = parse_csv_records(text) or [[]]

    def parse_record(record: list[str]) -> dict | None:
        try:
            fields = dict(zip(header, record, strict=True))
            row = {}
            for column in SOURCE_TABLES[table]:
                field = fields[column.name]
                if not field and not column.nullable:
                    return None
                row[column.name] = (
                    _parse_value(field, column.dataType.simpleString())
                    if field
                    else None
                )
            return row
        except (KeyError, ValueError):
            return None

    return [parse_record(record) for record in records]


def delivered_files(market: Market) -> list[dict]:
    """Return source table export files, oldest first, with ``table_name`` and ``records``."""
    table_by_file_name = {f"{name}.csv": name for name in SOURCE_TABLES}
    return [
        {**file, "table_name": table, "records": parse_file(table, file["file_text"])}
        for file in market.sql("FROM export_files ORDER BY exported_at, file_id")
        if (table := table_by_file_name.get(file["file_name"]))
    ]


def merged_orders(market: Market) -> list[dict]:
    """Return the orders after upserting every delivered version in export order."""
    existing = {row["order_id"]: row for row in market.sql("FROM shop_orders")}
    unchanged_metadata = {"change_type": "kept", "source_file_id": None}
    merged = {order_id: row | unchanged_metadata for order_id, row in existing.items()}
    for file in delivered_files(market):
        for row in filter(
            None, file["records"] if file["table_name"] == "shop_orders" else []
        ):
            change_type = "updated" if row["order_id"] in existing else "inserted"
            change_metadata = {
                "change_type": change_type,
                "source_file_id": file["file_id"],
            }
            merged[row["order_id"]] = row | change_metadata
    return list(merged.values())


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_of_ten_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia over ten runs of Lloyd's algorithm with k-means++ seeding."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(60):
            labels = squared_distances(points, centroids).argmin(axis=1)
            new_centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise distances."""
    cluster_sizes, scores = np.bincount(labels), []
    squared_norms = np.vecdot(points, points)
    membership = np.eye(len(cluster_sizes))[:, labels].copy()
    points_t = points.T.copy()
    for point, squared_norm, label in zip(points, squared_norms, labels):
        distance_sums = membership @ np.sqrt(
            np.abs(squared_norms - 2 * point @ points_t + squared_norm)
        )
        intra_dist = distance_sums[label] / max(cluster_sizes[label] - 1, 1)
        inter_dist = np.delete(distance_sums / cluster_sizes, label).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if cluster_sizes[label] > 1
            else 0.0
        )
    return float(np.mean(scores))


class ReferenceRecommender:
    """Brute-force recommender that scores every product for one customer at a time."""

    def __init__(self, market: Market, factors: list[dict], num_neighbours: int = 70):
        self.factors = {
            (row["kind"], row["id"]): np.array(row["factors"]) for row in factors
        }
        self.products = sorted(
            entity_id for kind, entity_id in self.factors if kind == "product"
        )
        self.product_factors = np.array(
            [self.factors["product", product_id] for product_id in self.products]
        )
        self.neighbours = group_records(
            market.sql(nearest_products_sql(num_neighbours)), "product_id"
        )
        catalogue = market.sql(PRODUCT_CATEGORIES)
        self.category = {
            product["product_id"]: product["category"] for product in catalogue
        }
        self.bought = defaultdict(set)
        for interaction in market.sql(INTERACTION_MATRIX):
            self.bought[interaction[CUSTOMER_KEY]].add(interaction["product_id"])

    def collaborative(self, customer_id: str, top_n: int) -> dict[str, float]:
        """Return the top unpurchased products and their collaborative scores, highest first."""
        scores = (self.product_factors * self.factors["customer", customer_id]).sum(
            axis=1
        )
        top_indices = np.argsort(-scores, kind="stable")[
            : top_n + len(self.bought[customer_id])
        ]
        unpurchased_indices = [
            i for i in top_indices if self.products[i] not in self.bought[customer_id]
        ]
        return {self.products[i]: scores[i] for i in unpurchased_indices[:top_n]}

    def blended(self, customer_id: str, top_n: int) -> list[dict]:
        """Return the top collaborative and content-based candidates by descending hybrid score."""
        if top_n < 1 or customer_id not in self.bought:
            return []
        cf_scores = self.collaborative(customer_id, 2 * top_n)
        content_scores = defaultdict(float)
        for purchased_id in self.bought[customer_id]:
            for neighbour in self.neighbours[purchased_id][:top_n]:
                product_id = neighbour["similar_product_id"]
                content_scores[product_id] = max(
                    content_scores[product_id], neighbour["similarity"]
                )
        candidates = [
            {
                "product_id": product_id,
                "category": self.category.get(product_id, "unknown"),
                "hybrid_score": 0.6 * cf_scores.get(product_id, 0.0)
                + 0.4 * content_scores[product_id],
                "cf_score": cf_scores.get(product_id, 0.0),
                "content_score": content_scores[product_id],
            }
            for product_id in sorted(
                {*cf_scores, *content_scores} - self.bought[customer_id]
            )
        ]
        return sorted(candidates, key=lambda candidate: -candidate["hybrid_score"])[
            :top_n
        ]
