"""Run stages individually, or as a resumable pipeline that executes only incomplete or outdated stages."""

from collections.abc import Mapping

from brinkwatch.plans.dependencies import made_from, get_stage_dependencies
from brinkwatch.plans.job import Job
from brinkwatch.plans.stages import STAGES, Stage
from brinkwatch.sources.warehouse import Note, Warehouse, table_name

_NOTE_PREFIX = "stage "


def run_stages(job: Job, *stages: Stage) -> None:
    """Run the given stages in order, committing after each. Their records are cleared, so a full run reruns them."""
    for stage in stages:
        job.warehouse.commit(
            [*stage(job), *job.quarantine()], {_NOTE_PREFIX + stage.__name__: None}
        )


def run_all(
    job: Job, stages: Mapping[str, Stage] = STAGES, force: bool = False
) -> list[str]:
    """Run the outdated stages, or all stages if `force` is set, and return the names of those that ran.

    A stage's input fingerprints are committed atomically with its tables. Each stage is checked just before it would
    run, so a rerun that changes no rows does not trigger downstream stages.
    """
    fingerprints = made_from(job, list(stages))
    attempt = 1 + max(
        (
            record.content["attempt"]
            for record in _read_stage_records(job.warehouse).values()
        ),
        default=0,
    )
    executed_stages = []
    for name, stage in stages.items():
        if force or _get_rerun_reasons(job, name, fingerprints[name]):
            changes = stage(job)
            tables = [table_name(change.table) for change in changes]
            record = {
                "made_from": fingerprints[name],
                "tables": tables,
                "attempt": attempt,
            }
            job.warehouse.commit(
                [*changes, *job.quarantine()], {_NOTE_PREFIX + name: record}
            )
            executed_stages.append(name)
    return executed_stages


def find_outdated_stages(
    job: Job, stages: Mapping[str, Stage] = STAGES
) -> dict[str, list[str]]:
    """Map each currently outdated stage to its rerun reasons. Running these may invalidate downstream stages."""
    reasons_by_stage = {
        name: _get_rerun_reasons(job, name, fingerprints)
        for name, fingerprints in made_from(job, list(stages)).items()
    }
    return {name: reasons for name, reasons in reasons_by_stage.items() if reasons}


def get_attempts_by_table(warehouse: Warehouse) -> dict[str, int]:
    """Map each table of a full run to the number of the attempt that last wrote it."""
    records = (record.content for record in _read_stage_records(warehouse).values())
    return {
        table: record["attempt"] for record in records for table in record["tables"]
    }


def _read_stage_records(warehouse: Warehouse) -> dict[str, Note]:
    metadata_items = warehouse.notes().items()
    return {
        name.removeprefix(_NOTE_PREFIX): metadata
        for name, metadata in metadata_items
        if name.startswith(_NOTE_PREFIX) and metadata.content
    }


def _get_rerun_reasons(
    job: Job, stage_name: str, fingerprints: Mapping[str, str]
) -> list[str]:
    """List the inputs, settings and stored tables (including the stage's outputs) that changed since its last run."""
    record = _read_stage_records(job.warehouse).get(stage_name)
    if record is None:
        return ["no record"]
    previous_fingerprints = record.content["made_from"]
    tracked_tables = {
        *record.content["tables"],
        *map(table_name, get_stage_dependencies(stage_name, job.settings).stored),
    }
    return sorted(
        {
            name
            for name in fingerprints
            if fingerprints[name] != previous_fingerprints.get(name)
        }
        | tracked_tables & record.changed_since
    )
