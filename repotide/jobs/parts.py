"""Track which runs have been applied to each table, and for which repos."""

import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.schemas import Table
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.landing import Run, in_runs
from repotide.sources.store import Snapshot, Update


@dataclass(frozen=True)
class RunPart:
    """The subset of a run for the repos in `scope`, excluding the scopes already `loaded`."""

    run: Run
    scope: Scope = ALL_REPOS
    loaded: tuple[Scope, ...] = ()


def in_parts(parts: Sequence[RunPart]) -> Column:
    """Build a predicate matching records whose `run_at` and `repo` belong to one of `parts`."""
    runs_by_scope = defaultdict(list)
    for part in parts:
        runs_by_scope[part.scope, part.loaded].append(part.run)
    repo, predicate = F.col("repo"), F.lit(False)
    for (scope, loaded_scopes), runs in runs_by_scope.items():
        conditions = (
            in_runs(runs),
            scope.covers(repo),
            *(~loaded.covers(repo) for loaded in loaded_scopes),
        )
        predicate |= reduce(operator.and_, conditions)
    return predicate


def get_applied_parts(snapshot: Snapshot, table: Table) -> list[RunPart]:
    """Return the run parts applied to `table`, in load order. The parts never overlap."""
    parts, loaded_scopes = [], defaultdict(tuple)
    for run_id, lookback_days, *scope_fields in snapshot.facts.get(
        _metadata_key(table), ()
    ):
        parts.append(
            RunPart(
                Run.from_id(run_id, lookback_days),
                Scope(*scope_fields),
                loaded_scopes[run_id],
            )
        )
        loaded_scopes[run_id] += (parts[-1].scope,)
    return parts


def get_missing_parts(
    snapshot: Snapshot, table: Table, runs: Sequence[Run], scope: Scope = ALL_REPOS
) -> list[RunPart]:
    """Return the parts of `runs` within `scope` that have not been applied to `table`."""
    loaded_scopes = {
        part.run.id: (*part.loaded, part.scope)
        for part in get_applied_parts(snapshot, table)
    }
    parts = (RunPart(run, scope, loaded_scopes.get(run.id, ())) for run in runs)
    return [
        part
        for part in parts
        if not any(loaded.includes(scope) for loaded in part.loaded)
    ]


def record_parts(update: Update, table: Table, parts: Sequence[RunPart]) -> None:
    entries = [
        [part.run.id, part.run.lookback_days, *astuple(part.scope)] for part in parts
    ]
    update.record(
        **{
            _metadata_key(table): [
                *update.before.facts.get(_metadata_key(table), ()),
                *entries,
            ]
        }
    )


def _metadata_key(table: Table) -> str:
    return f"runs_in_{table.name}"
