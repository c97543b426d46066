"""Pure-Python reference implementation of the warehouse loads."""

from __future__ import annotations

from datetime import datetime

from chipledger import schemas
from tests.support import plain_pages
from tests.support.frames import nulls_first, read_rows

NAME_TABLES = {
    "cpu_model": ("cpu_model_names", "cpu_model_id"),
    "system": ("system_names", "system_id"),
}
SECTIONS = {**schemas.NESTED_SPEC_COLUMNS, **schemas.NESTED_WORKLOAD_COLUMNS}


class ReferenceWarehouse(dict):
    """All tables in an input directory, loaded as lists of dicts and keyed by table name."""

    default_cutoff = datetime(2025, 12, 2)

    def __init__(self, data_dir):
        super().__init__(
            {name: read_rows(data_dir, name) for name in schemas.TABLE_SCHEMAS}
        )

    def read(self, kind):
        """Return ``(page, error_code, *content)`` for each page of a given kind, in fetch order."""
        pages = sorted(self[f"{kind}_pages"], key=lambda page: page["page_id"])
        return [
            (page, *getattr(plain_pages, f"{kind}_page")(page["html"]))
            for page in pages
        ]

    def entries(self):
        return [
            {**page, **run} for page, _, runs in self.read("search") for run in runs
        ]

    def page_counts(self):
        first_pages = [
            p for p in self["search_pages"] if p["page"] == 1 and p["html"] is not None
        ]
        latest_pages = {
            search(page): page
            for page in sorted(first_pages, key=lambda page: page["page_id"])
        }
        return [
            {**p, "total_pages": plain_pages.total_pages(p["html"])}
            for p in latest_pages.values()
        ]

    def ids_by_name(self):
        ids = {}
        for row in self["cpu_model_names"]:
            ids.setdefault(row["cpu_model"], set()).add(row["cpu_model_id"])
        return ids

    def cutoffs(self):
        upload_times = {}
        for row in self["cpu_model_results"]:
            if row["uploaded"]:
                upload_times.setdefault(row["cpu_model_id"], []).append(row["uploaded"])
        cutoffs = {}
        for row in self["cpu_model_names"]:
            if row["cpu_model"] not in (None, "ARM"):
                watermark = max(
                    upload_times.get(row["cpu_model_id"], [self.default_cutoff])
                )
                cutoffs[row["cpu_model"]] = min(
                    watermark, cutoffs.get(row["cpu_model"], watermark)
                )
        return cutoffs

    def judged_entries(self):
        """Return entries from searches with a cutoff, each with its rejection reason, if any."""
        cutoffs = self.cutoffs()
        entries = [entry for entry in self.entries() if entry["search_term"] in cutoffs]
        stop_pages = {}
        for entry in sorted(entries, key=lambda entry: entry["page"]):
            entry.update(cutoff=cutoffs[entry["search_term"]], reason=None)
            if (
                entry["date_text"]
                and (entry["uploaded"] or datetime.min) < entry["cutoff"]
            ):
                entry["reason"] = "too_old" if entry["uploaded"] else "bad_date"
                stop_pages.setdefault(search(entry), entry["page"])
            elif entry["page"] > stop_pages.get(search(entry), entry["page"]):
                entry["reason"] = "after_stop"
        return entries

    def sightings(self):
        return [
            (kind, page["fetched_at"], name)
            for kind in ("latest", "ranking")
            for page, *_, names in self.read(kind)
            for name in names
        ]

    def ranking_rows(self):
        return [
            {**page, **row} for page, _, rows, _ in self.read("ranking") for row in rows
        ]

    def sound_crawls(self):
        """Return each valid crawl's benchmark rows keyed by model name, in crawl ID order."""
        errors = [
            (page["crawl_id"], error_code)
            for page, error_code, *_ in self.read("ranking")
        ]
        invalid_crawl_ids = {
            crawl_id
            for crawl_id, error_code in errors
            if error_code in ("no_html", "bad_score")
        }
        crawls = {}
        for row in self.ranking_rows():
            sections_by_model = crawls.setdefault(row["crawl_id"], {})
            sections_by_model.setdefault(row["cpu_model"], {})[row["section"]] = row
        return {
            crawl_id: {
                name: _parse_benchmark(sections)
                for name, sections in crawls[crawl_id].items()
            }
            for crawl_id in sorted(crawls.keys() - invalid_crawl_ids)
        }

    def sound_details(self):
        return [
            {**page, **content} for page, _, content in self.read("detail") if content
        ]

    def register(self, column, names):
        """Insert new names into the dimension table and return the full name-to-ID mapping."""
        table, key = NAME_TABLES[column]
        new_names = set(names) - {row[column] for row in self[table]}
        next_id = 1 + max((row[key] for row in self[table]), default=0)
        sorted_names = sorted(new_names, key=lambda name: nulls_first([name]))
        self[table] += [
            {key: name_id, column: name}
            for name_id, name in enumerate(sorted_names, next_id)
        ]
        return {
            row[column]: row[key]
            for row in sorted(self[table], key=lambda row: row[key])
        }

    def sync_model_names(self):
        self.register("cpu_model", [name for *_, name in self.sightings()])

    def sync_results(self):
        self.load([entry for entry in self.judged_entries() if entry["reason"] is None])

    def load(self, runs):
        for column, (_, key) in NAME_TABLES.items():
            ids = self.register(column, [run[column] for run in runs])
            runs = [{**run, key: ids[run[column]]} for run in runs]
        columns = schemas.RESULTS_SCHEMA.fieldNames()
        distinct_rows = {
            tuple(row[name] for name in columns)
            for row in self["cpu_model_results"] + runs
        }
        self["cpu_model_results"] = [dict(zip(columns, row)) for row in distinct_rows]

    def sync_benchmarks(self):
        if crawls := self.sound_crawls():
            self["cpu_model_benchmarks"] = list(crawls[max(crawls)].values())

    def sync_details(self):
        """Insert detail rows for models that have none and return the inserted rows."""
        excluded_model_ids = {None} | {
            row["cpu_model_id"] for row in self["cpu_model_details"]
        }
        runs = [
            (row["cpu_result_id"], row["cpu_model_id"])
            for row in self["cpu_model_results"]
        ]
        latest_result_ids = {
            model_id: result_id for result_id, model_id in sorted(runs, key=nulls_first)
        }
        details_by_result_id = {
            page["cpu_result_id"]: page for page in self.sound_details()
        }
        new_rows = [
            add_section_structs(
                {**details_by_result_id[result_id], "cpu_model_id": model_id}
            )
            for model_id, result_id in latest_result_ids.items()
            if model_id not in excluded_model_ids and result_id in details_by_result_id
        ]
        self["cpu_model_details"] += new_rows
        return new_rows

    def named_results(self):
        rows = self["cpu_model_results"]
        for column, (table, key) in NAME_TABLES.items():
            names = dict(
                sorted(
                    ((row[key], row[column]) for row in self[table]), key=nulls_first
                )
            )
            rows = [{**row, column: names.get(row[key])} for row in rows]
        return rows


def search(row):
    return row["crawl_id"], row["search_term"]


def add_section_structs(row):
    """Add a struct column for each of the row's sections (a dict keyed by label, or None)."""
    for section, nested in SECTIONS.items():
        values = row[section]
        fields = {
            schemas.label_to_field_name(label): (values or {}).get(label)
            for label in nested.labels
        }
        row[nested.column] = None if values is None else fields
    return row


def add_overview_columns(row):
    def count_non_null_fields(nested_columns):
        return sum(
            v is not None
            for nested in nested_columns.values()
            for v in (row[nested.column] or {}).values()
        )

    return {
        **row,
        "memory_size": (row["memory_info"] or {}).get("size"),
        "single_hdr_score": (
            (row["single_core_benchmarks"] or {}).get("hdr") or {}
        ).get("score"),
        "spec_count": count_non_null_fields(schemas.NESTED_SPEC_COLUMNS),
        "workload_count": count_non_null_fields(schemas.NESTED_WORKLOAD_COLUMNS),
        "null_records": sum(
            row[nested.column] is None for nested in schemas.NESTED_COLUMNS
        ),
    }


def _parse_benchmark(sections):
    single = sections.get("single-core", {})
    multi = sections.get("multi-core", {})
    scores = {
        "single_core_score": single.get("score"),
        "multi_core_score": multi.get("score"),
    }
    return {**multi, **single, **scores}
