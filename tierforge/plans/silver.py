"""Bronze to silver: split wide tables into the dimension and fact tables defined by the column mapping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column, normalize
from tierforge.functions.rows import all_not_null
from tierforge.operators.checks import find_key_violations, find_orphan_keys
from tierforge.operators.merge import INSERTED, KEPT, UPDATED
from tierforge.operators.versions import get_latest_records, precedence
from tierforge.plans.mapping import Target, read_targets, transformed
from tierforge.plans.outcomes import BROKEN_KEYS, TableOutcome, run_per_table
from tierforge.plans.silver_rows import INSERT_FLAG, build_silver_target, source_version
from tierforge.session import run_concurrently
from tierforge.sources.frames import union_all
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import stage
from tierforge.sources.table import Keys, Table

LOADED = "loaded"


class SilverBuild:
    """Creates and loads the silver tables for a set of bronze sources.

    The mapping is read once. It refers to sources by unqualified name, or as ``schema.name`` if ``schema`` is given.
    If ``transform`` is set, the transformations listed in the mapping are applied to each target's string columns.

    Each job returns one outcome per target, whose message lists any mapped columns missing from the source.
    A target that fails is left unchanged and does not stop the others.
    """

    def __init__(
        self,
        mapping: DataFrame,
        sources: Sequence[str],
        bronze: Layer,
        silver: Layer,
        schema: str | None = None,
        transform: bool = False,
    ):
        prefix = f"{normalize(schema)}." if schema else ""
        self.spark = silver.create().spark
        self._sources = {
            prefix + normalize(name): bronze.read(name) for name in sources
        }
        self._transform = transform
        self.targets = read_targets(mapping, self._sources)
        self.tables: dict[Target, Table] = {
            target: silver.adopt(target.stored_as) for target in self.targets
        }

    def create_tables(self) -> list[TableOutcome]:
        """Create each missing table as an empty table with its source's column types, and record its keys."""
        return self._for_each(self.targets, self._create)

    def split(self) -> list[TableOutcome]:
        """Overwrite each table with a projection of all source rows, using the mapping's output column names."""
        return self._for_each(self.targets, self._project)

    def load(self, run_id: str | None = None) -> list[TableOutcome]:
        """Upsert the latest source record per key, dimensions before facts, then validate all keys.

        A table that loads but fails validation gets the status ``broken_keys``. A target without a primary key is
        deduplicated on all columns. Loads are idempotent.
        """
        dimensions = [target for target in self.targets if not target.is_fact]
        facts = [target for target in self.targets if target.is_fact]
        job = partial(self._load, winners=self._winners(), run_id=run_id)
        outcomes = self._for_each(dimensions, job) + self._for_each(facts, job)
        return run_concurrently(
            self.spark,
            lambda pair: self._checked(*pair),
            zip(dimensions + facts, outcomes, strict=True),
        )

    def broken_keys(self, target: Target) -> dict[str, int]:
        """Return the row count for each key violation in a stored table, or an empty dict if there are none.

        In addition to its declared keys, a fact table is checked against every dimension whose key it contains.

        Each check runs as a separate job. In a single query they would compete for cores, and since key columns
        produce little shuffle data, adaptive query execution would coalesce the largest check into a few tasks.
        """
        checks = list(self._findings(target))
        counts = run_concurrently(
            self.spark,
            lambda check: check[1].agg(F.sum("row_count")).first()[0],
            checks,
        )
        violations = Counter()
        for (violation, _), row_count in zip(checks, counts, strict=True):
            violations[violation] += row_count or 0
        return {
            violation: row_count
            for violation, row_count in sorted(violations.items())
            if row_count
        }

    def _for_each(
        self, targets: Sequence[Target], job: Callable[[Target], TableOutcome]
    ) -> list[TableOutcome]:
        def run_job(target: Target) -> TableOutcome:
            outcome = (
                job(target)
                if target.columns
                else TableOutcome(target.stored_as, "no_columns")
            )
            message = f"{target.source} has no column {', '.join(target.missing)}"
            return replace(outcome, message=message) if target.missing else outcome

        return run_per_table(
            self.spark,
            {target.stored_as: partial(run_job, target) for target in targets},
        )

    def _rules(self, target: Target) -> dict[str, frozenset[str]]:
        columns = target.columns if self._transform else ()
        return {
            mapped.name: mapped.transformations
            for mapped in columns
            if mapped.transformations
        }

    def _source_rows(self, target: Target) -> DataFrame:
        return transformed(self._sources[target.source], self._rules(target))

    def _mapped_rows(self, target: Target) -> DataFrame:
        return self._source_rows(target).select(*map(column, target.column_names))

    def _create(self, target: Target) -> TableOutcome:
        if self.tables[target].exists():
            return TableOutcome(target.stored_as, "exists")
        self.tables[target].replace(self._mapped_rows(target).limit(0), target.keys)
        return TableOutcome(target.stored_as, "created")

    def _project(self, target: Target) -> TableOutcome:
        outputs = target.outputs()
        df = self._source_rows(target).select(
            [column(mapped.name).alias(name) for name, mapped in outputs.items()]
        )
        primary_key = tuple(
            name for name, mapped in outputs.items() if mapped.is_primary_key
        )
        self.tables[target].replace(df, Keys(primary_key))
        return TableOutcome(target.stored_as, LOADED)

    def _winners(self) -> dict[Target, Callable[[], DataFrame]]:
        """Map each keyed target to a callable returning its latest source records. Compatible targets share one pass."""
        target_groups: dict[tuple, list[Target]] = {}
        for target in (target for target in self.targets if target.keys.primary):
            target_groups.setdefault(
                (target.source, target.keys.primary, *self._rules(target).items()), []
            ).append(target)

        def deduplicate_source(targets: list[Target]) -> DataFrame:
            keys = targets[0].keys.primary
            source_df = self._source_rows(targets[0])
            order_columns = precedence(
                source_df,
                keys,
                columns=[name for target in targets for name in target.column_names],
            )
            latest_df = get_latest_records(
                source_df.filter(all_not_null(keys)),
                keys,
                columns=[*keys, *order_columns],
            )
            return stage(latest_df) if len(targets) > 1 else latest_df

        group_loaders = [
            (targets, _memoize(partial(deduplicate_source, targets)))
            for targets in target_groups.values()
        ]
        return {
            target: loader for targets, loader in group_loaders for target in targets
        }

    def _load(
        self,
        target: Target,
        winners: dict[Target, Callable[[], DataFrame]],
        run_id: str | None,
    ) -> TableOutcome:
        keys, columns = target.keys, target.column_names
        if not keys.primary:
            return self._add_distinct_rows(target, run_id)
        df = winners[target]()
        version_columns = (
            []
            if target.is_fact
            else [
                source_version(precedence(df, keys.primary, columns=columns), columns)
            ]
        )
        df = df.select(*map(column, columns), *version_columns)
        counts = build_silver_target(self.tables[target], keys).merge_unique(df, run_id)
        return TableOutcome(
            target.stored_as,
            LOADED,
            inserted=counts[INSERTED],
            updated=counts[UPDATED],
            kept=counts[KEPT],
        )

    def _add_distinct_rows(self, target: Target, run_id: str | None) -> TableOutcome:
        table = self.tables[target]
        source_df = self._mapped_rows(target)
        existing_df = table.create(source_df.schema).read()
        table.replace(
            union_all([existing_df, source_df])
            .withColumn(INSERT_FLAG, F.lit(True))
            .distinct(),
            target.keys,
            run_id,
        )
        existing_count = existing_df.count()
        return TableOutcome(
            target.stored_as,
            LOADED,
            inserted=table.read().count() - existing_count,
            updated=0,
            kept=existing_count,
        )

    def _checked(self, target: Target, outcome: TableOutcome) -> TableOutcome:
        violations = self.broken_keys(target) if outcome.status == LOADED else {}
        messages = [
            outcome.message,
            *(
                f"{row_count} rows have {violation}"
                for violation, row_count in violations.items()
            ),
        ]
        return (
            replace(
                outcome, status=BROKEN_KEYS, message="; ".join(filter(None, messages))
            )
            if violations
            else outcome
        )

    def _findings(self, target: Target) -> Iterator[tuple[str, DataFrame]]:
        df, keys = self.tables[target].read(), target.keys
        if keys.primary:
            keys_df = df.select(*map(column, keys.primary))
            yield f"a null or repeated {', '.join(keys.primary)}", find_key_violations(
                keys_df, keys.primary
            )
        for name, parent in keys.foreign.items():
            yield f"no {name} in {parent}", find_orphan_keys(
                df, self._sources[parent], [name]
            )
        for dimension in filter(target.points_at, self.targets):
            table = self.tables[dimension]
            key = dimension.keys.primary
            dimension_df = (
                table.read()
                if table.exists() and set(key) <= set(table.schema.names)
                else df.limit(0)
            )
            yield f"no {', '.join(key)} in {dimension.stored_as}", find_orphan_keys(
                df, dimension_df, key
            )


def _memoize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``compute`` across threads: the first caller runs it while the others block until it finishes."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> DataFrame:
        with lock:
            return cached_compute()

    return get_result
