"""Run the extraction in checkpointed stages so that long runs can resume after a failure."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from wardline.errors import InputError, StorageError
from wardline.functions.frames import checksum, local_frame, run_concurrently, union_all
from wardline.operators import study_ids
from wardline.operators.course import build_daily_course
from wardline.operators.drafts import EXTRACT_INPUTS, build_concept_rules, summary_of
from wardline.operators.observations import observations
from wardline.plans.extract import (
    ExtractOptions,
    validate_delivery,
    course_spans,
    assign_study_numbers,
    prepare_delivery_tables,
)
from wardline.schemas import INPUT_TABLES, RESULT_TABLES
from wardline.sinks.catalog import save_tables
from wardline.sinks.csv_export import export_csv, archive_previous_exports
from wardline.sources.warehouse import Warehouse
from wardline.storage import files
from wardline.storage.tables import StoredTable

logger = logging.getLogger(__name__)

Phase = dict[str, Callable[[], DataFrame]]

_SOURCE_TABLES = (
    "facts cohort stays demographics date_list med_map lab_map site_config".split()
)


@dataclass(frozen=True)
class ResumableExtract:
    """An extraction that checkpoints its progress to `state_dir`, which contains real patient IDs.

    Each stage commits its result atomically to its own table and reads only the inputs and earlier
    stages. Restarts are therefore idempotent: no row is appended twice, no ID is replaced twice,
    and the existing mapping is reused. Commits are labelled with the as-of time, the options and
    a checksum of the inputs, which costs one column-pruned scan per run. A restart is rejected if
    any of these have changed.

    `by_concept_type` runs each observation type as a separate stage, at the cost of one scan each.
    """

    warehouse: Warehouse
    as_of: date | datetime
    state_dir: str
    output_dir: str | None = None
    options: ExtractOptions = ExtractOptions()
    by_concept_type: bool = True

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the pending stages, up to and including `stop_after` if set. Return their names."""
        self._require_separate_folders()
        phases = self._phases()
        names = [name for phase in phases for name in phase]
        pending = [name for name in names if not self.is_finished(name)]
        if stop_after is not None:
            if stop_after not in names:
                raise InputError(
                    f"there is no stage {stop_after!r}; the stages are {names}"
                )
            pending = [
                name for name in pending if names.index(name) <= names.index(stop_after)
            ]
        label = self._label
        for phase in phases:
            to_run = [name for name in phase if name in pending]
            run_concurrently(
                self.warehouse.spark, partial(self._finish, phase, label), to_run
            )
        return pending

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage is committed. Raise `StorageError` on a commit label mismatch."""
        commits = self._table(stage).commits()
        for commit in commits:
            hashes = zip(commit.label.split("-"), self._label.split("-"), strict=False)
            for field, (old, new) in zip(
                ("as-of time", "options", "inputs"), hashes, strict=False
            ):
                if old != new:
                    raise StorageError(
                        f"the {field} changed since {self.state_dir} was begun"
                    )
        return bool(commits)

    def result(self, stage: str) -> DataFrame:
        """Read the output of a finished stage, such as 'withheld'."""
        return self._table(stage).read()

    def saved_tables(self) -> dict[str, str]:
        """Return the catalog name of each final table, once the run has saved them."""
        return dict(self.result("saved").collect())

    @cached_property
    def _label(self) -> str:
        names = (
            [*_SOURCE_TABLES, "crosswalk"]
            if self.options.study_ids == "crosswalk"
            else _SOURCE_TABLES
        )
        self.warehouse.require(*names)
        inputs = {
            name: self.warehouse.table(name)[INPUT_TABLES[name].required]
            for name in names
        }
        options = repr(
            (self.options, self.options.secret, self.output_dir, self.by_concept_type)
        )
        parts = (self.as_of.isoformat(), options, checksum(inputs))
        return "-".join(
            hashlib.sha256(part.encode()).hexdigest()[:16] for part in parts
        )

    def _require_separate_folders(self) -> None:
        self.options.require_folder(self.output_dir)
        if not self.output_dir:
            return
        qualify_path = partial(files.qualified, self.warehouse.spark)
        if f"{qualify_path(self.state_dir)}/".startswith(
            f"{qualify_path(self.output_dir)}/"
        ):
            raise InputError(
                "the stages hold real ids, so they cannot lie in the output folder"
            )

    def _table(self, stage: str) -> StoredTable:
        return StoredTable(self.warehouse.spark, f"{self.state_dir}/{stage}")

    def _finish(self, phase: Phase, label: str, stage: str) -> None:
        self._table(stage).replace(phase[stage](), label)
        logger.info("Finished stage %s", stage)

    def _phases(self) -> list[Phase]:
        """Return the phases in execution order. Stages within a phase are independent."""
        warehouse, options = self.warehouse, self.options
        warehouse.require(*EXTRACT_INPUTS)
        rules = build_concept_rules(warehouse, options.loose_procedures)
        scans = {"observations": rules}
        if self.by_concept_type:
            scans = {rule.concept_type: [rule] for rule in rules}
        scan_facts = partial(observations, warehouse.facts, warehouse.cohort)
        sources = {
            "summary": ["summary"],
            "course": ["course"],
            "observations": list(scans),
        }
        exports = RESULT_TABLES if options.write_csv else ()
        return [
            {
                "summary": partial(
                    summary_of, warehouse, self.as_of, options.nearest_day
                ),
                "course": partial(course_spans, warehouse, options),
                **{
                    name: partial(scan_facts, stage_rules)
                    for name, stage_rules in scans.items()
                },
            },
            {
                "numbers": lambda: assign_study_numbers(
                    self.result("summary"), warehouse, options
                )
            },
            {"numbered-mapping": self._accept_numbers},
            {
                f"numbered-{name}": partial(self._attach_numbers, sources[name])
                for name in sources
            },
            {
                "withheld": partial(self._report_withheld, list(sources)),
                **{
                    f"stamped-{name}": partial(self._stamp, name)
                    for name in RESULT_TABLES
                },
            },
            {"checked": self._check},
            {
                **{f"exported-{name}": partial(self._export, name) for name in exports},
                **({"saved": self._save} if options.save_tables else {}),
            },
        ]

    def _accept_numbers(self) -> DataFrame:
        mapping = study_ids.get_accepted_mapping(self.result("numbers"))
        study_ids.require_one_to_one(mapping)
        return mapping

    def _attach_numbers(self, stages: list[str]) -> DataFrame:
        df = union_all(map(self.result, stages))
        if self.options.study_ids == "keep":
            return df.withColumn("study_num", df.patient_num)
        return study_ids.with_study_numbers(df, self.result("numbered-mapping"))

    def _report_withheld(self, names: list[str]) -> DataFrame:
        unmapped = {
            name: study_ids.filter_unmapped_rows(self.result(f"numbered-{name}"))
            for name in names
        }
        unmapped["course"] = build_daily_course(
            unmapped["course"], self.warehouse.calendar
        )
        return study_ids.report_withheld(
            unmapped, self.options.on_unmapped, self.result("numbers")
        )

    def _stamp(self, name: str) -> DataFrame:
        df = self.result(f"numbered-{name}")
        output_df = (
            df if name == "mapping" else study_ids.replace_ids_with_study_numbers(df)
        )
        return study_ids.add_site_id(output_df, self.warehouse.site.siteid)

    @cached_property
    def _final_tables(self) -> dict[str, DataFrame]:
        tables = {name: self.result(f"stamped-{name}") for name in RESULT_TABLES}
        return prepare_delivery_tables(
            tables, self.warehouse.calendar, self.options.csv_layout
        )

    def _check(self) -> DataFrame:
        """Validate the tables, then archive old exports so a partial run cannot mix deliveries."""
        long_texts = validate_delivery(self._final_tables)
        if self.options.write_csv:
            archive_previous_exports(
                self.warehouse.spark, self.output_dir, RESULT_TABLES
            )
        return local_frame(
            self.warehouse.spark, zip(map(str, long_texts)), "long_text string"
        )

    def _export(self, name: str) -> DataFrame:
        layout = self.options.csv_layout
        export_csv({name: self._final_tables[name]}, self.output_dir, layout)
        return local_frame(
            self.warehouse.spark, [[layout.export_name(name)]], "export string"
        )

    def _save(self) -> DataFrame:
        saved = save_tables(
            self._final_tables, self.options.table_prefix, self.options.tables_dir
        )
        return local_frame(
            self.warehouse.spark, saved.items(), "name string, saved_as string"
        )
