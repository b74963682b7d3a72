"""Job input and output locations, and orchestration of persisted stages and their dependencies."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketry.operators import purchases
from basketry.session import run_concurrently, new_scratch_path, scratch_scope
from basketry.sources.marketplace import Marketplace
from basketry.sources.store import Store, Version

log = logging.getLogger(__name__)


def load_customer_orders(shop: Marketplace) -> DataFrame:
    """Load the orders that match a known customer."""
    return purchases.join_orders_to_customers(
        shop["shop_orders"], shop["shop_customers"]
    )


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes one store version from the sources and its upstream stages."""

    store: str
    needs: tuple[Stage, ...]
    write: Callable[..., None]

    @property
    def name(self) -> str:
        """The stage name, recorded with each version because stages can share a store."""
        return self.write.__name__


def stage(
    store: str, needs: tuple[Stage, ...] = ()
) -> Callable[[Callable[..., None]], Stage]:
    """Return a decorator that turns ``function(shop, version, *upstream_versions)`` into a stage."""
    return partial(Stage, store, needs)


class Run:
    """The execution context of a job, including its source and output directories.

    Each version records the stage that wrote it and a fingerprint of the source files. This lets a
    restarted run skip completed stages, and invalidates all stages when the source files change.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None):
        self.spark = spark
        self.shop = Marketplace(spark, source)
        self.output = str(output or new_scratch_path(spark, "run")).rstrip("/")
        self._resumable = output is not None

    def store(self, name: str) -> Store:
        """Return the named store in the output directory."""
        return Store(self.spark, f"{self.output}/{name}")

    def build(self, target: Stage) -> Version:
        """Run a stage unconditionally, building any missing or stale dependencies first.

        Failures are retried once, except for input errors, which are deterministic.
        """
        inputs = self.finish_all(*target.needs)
        try:
            return self._attempt(target, inputs)
        except (ValueError, AnalysisException):
            raise
        except Exception:
            log.exception("Stage %s failed and is tried again", target.name)
        return self._attempt(target, inputs)

    def last(self, *stages: Stage) -> Version | None:
        """Return the latest output of any of the given stages, regardless of source fingerprint."""
        versions = [
            self.store(target.store).latest(stage=target.name) for target in stages
        ]
        return max(
            filter(None, versions),
            key=lambda version: version.notes["started"],
            default=None,
        )

    def load(self, target: Stage) -> Version:
        """Return a stage's latest output, even if stale, building it only if none exists."""
        return self.last(target) or self.build(target)

    def current(self, target: Stage) -> Version | None:
        """Return a stage's latest output if it was built from the current sources, else None."""
        latest = self.last(target)
        return latest if latest and latest.notes["sources"] == self._sources else None

    def finish(self, target: Stage) -> Version:
        """Return a stage's output for the current sources, building it if missing or stale."""
        return self.current(target) or self.build(target)

    def finish_all(self, *targets: Stage) -> list[Version]:
        """Run ``finish`` concurrently; stages must not depend on each other or share a dependency."""
        return run_concurrently(
            self.spark, *(partial(self.finish, target) for target in targets)
        )

    @cached_property
    def _sources(self) -> str | None:
        return self.shop.fingerprint() if self._resumable else None

    def _attempt(self, target: Stage, inputs: list[Version]) -> Version:
        metadata = {
            "stage": target.name,
            "sources": self._sources,
            "started": time.time(),
        }
        with scratch_scope(), self.store(target.store).new_version(
            **metadata
        ) as version:
            target.write(self.shop, version, *inputs)
            elapsed_seconds = version.notes["seconds"] = round(
                time.time() - metadata["started"], 3
            )
        log.info(
            "Stage %s wrote %s in %s s",
            target.name,
            version.folder.path,
            elapsed_seconds,
        )
        return version
