"""Cleaning, rejecting and merging raw file rows into the stored tables.

Raw rows carry ``source_file`` and ``row_no``; files are taken in name
order and rows by line, so "first" and "last" row are ``min_by`` /
``max_by`` over ``(source_file, row_no)``: a per-key aggregate with a
partial (map-side) step, never a window that would hold a hot key's rows
in one task.  Merges are pure functions from the stored table and the batch
to the new table; writing it is left to the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.cleansing import (blank_to_null, clean_cell, decode_prefecture,
                                            is_blank, parse_amount, parse_capacity, parse_date,
                                            raw_or_null, strip_hyphens, strip_ws)

FACILITY_COLUMNS = ["facility_id", "corporation_id", "name", "service_type", "service_detail",
                    "capacity", "opened_date", "postal_code", "prefecture", "city", "address",
                    "management_type", "match_status", "updated_at"]
CORPORATION_COLUMNS = ["corporation_id", "name", "type", "postal_code", "prefecture", "city",
                       "address", "established_date", "updated_at"]
FINANCIAL_COLUMNS = ["id", "corporation_id", "fiscal_year", "revenue", "ordinary_profit",
                     "net_assets", "total_assets", "employees", "report_url", "collected_at",
                     "updated_at"]

#: Default service type of the older facility files when the cell is blank.
DEFAULT_SERVICE_TYPE = "介護"


def _ts(as_of) -> Column:
    return F.lit(as_of).cast("timestamp")


def _first(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row per key in ``order`` (ascending), as a per-key aggregate."""
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def _last(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The last row per key in ``order``, as a per-key aggregate."""
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first failing rule's reason, or NULL when the row is accepted."""
    out = None
    for failed, reason in rules:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def with_reject_reason(df: DataFrame, source: str, corporations: DataFrame | None = None) -> DataFrame:
    """Tag each raw row with the reason its load rejects it (NULL: accepted).

    Rows read from files may carry ``overlong``: cells past the header, so
    that no cell can be trusted to stand under its own header.
    """
    overlong = (F.col("overlong") if "overlong" in df.columns else F.lit(False), "too_many_cells")
    if source in ("registry_rows", "facility_csv_rows"):
        return df.withColumn("_reason", _reason(overlong,
                                                (is_blank("facility_id"), "blank_facility_id")))
    if source == "corporation_rows":
        return df.withColumn("_reason", _reason(overlong,
                                                (is_blank("corporation_id"), "blank_corporation_id"),
                                                (is_blank("name"), "blank_name")))
    if source == "financial_rows":
        if corporations is None:
            raise ValueError("financial rows need the stored corporations")
        known = (corporations.select(F.col("corporation_id").alias("_known_id"))
                 .distinct())
        cid = strip_ws(F.col("corporation_id"))
        tagged = df.join(known, cid == F.col("_known_id"), "left")
        return tagged.withColumn("_reason", _reason(
            overlong,
            (is_blank("corporation_id"), "blank_corporation_id"),
            (~clean_cell("fiscal_year").rlike("^[0-9]+$") | clean_cell("fiscal_year").try_cast("int").isNull(),
             "bad_fiscal_year"),
            (F.col("_known_id").isNull(), "unknown_corporation"))).drop("_known_id")
    raise ValueError(f"unknown raw table {source!r}")


def rejects_of(tagged: DataFrame, source: str) -> DataFrame:
    """The rejected rows of a tagged table in the rejects layout."""
    return tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source_table"), "source_file", "row_no",
        F.col("_reason").alias("reason"))


def split_rejects(df: DataFrame, source: str, corporations: DataFrame | None = None):
    """(accepted rows, rejects) of one raw table; rejects carry a reason."""
    tagged = with_reject_reason(df, source, corporations)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source_table"), "source_file", "row_no",
        F.col("_reason").alias("reason"))
    return accepted, rejects


# ---------------------------------------------------------------- corporations

def clean_corporation_cells(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Master rows with cleaned and parsed cells (one row per input row)."""
    return rows.select(
        strip_ws("corporation_id").alias("corporation_id"),
        "source_file", "row_no", *keep,
        raw_or_null("name").alias("name"), raw_or_null("type").alias("type"),
        strip_hyphens(raw_or_null("postal_code")).alias("postal_code"),
        raw_or_null("prefecture").alias("prefecture"), raw_or_null("city").alias("city"),
        raw_or_null("address").alias("address"),
        parse_date("established_date").alias("established_date"))


def clean_corporation_rows(accepted: DataFrame, as_of) -> DataFrame:
    """Accepted master rows reduced to the last row per corporation id."""
    return latest_corporations(clean_corporation_cells(accepted), as_of)


def latest_corporations(cells: DataFrame, as_of) -> DataFrame:
    """Cleaned master rows reduced to the last row per corporation id."""
    last = _last(cells.select("corporation_id", "source_file", "row_no", *CORPORATION_COLUMNS[1:-1]),
                 "corporation_id", [F.col("source_file"), F.col("row_no")])
    return last.select(*CORPORATION_COLUMNS[:-1], _ts(as_of).alias("updated_at"))


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row."""
    keys = [key] if isinstance(key, str) else key
    kept = stored.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


# ---------------------------------------------------------------- financials

_AMOUNTS = ("revenue", "ordinary_profit", "net_assets", "total_assets")


def clean_financial_cells(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Financial rows with parsed cells (one row per input row)."""
    return rows.select(
        strip_ws("corporation_id").alias("corporation_id"),
        clean_cell("fiscal_year").try_cast("int").alias("fiscal_year"),
        "source_file", "row_no", *keep,
        *[parse_amount(c).alias(c) for c in _AMOUNTS],
        parse_amount("employees", "int").alias("employees"),
        raw_or_null("report_url").alias("report_url"))


def latest_financials(cells: DataFrame) -> DataFrame:
    """Parsed financial rows reduced to the last row per (corporation, year)."""
    cols = ["corporation_id", "fiscal_year", "source_file", "row_no", *_AMOUNTS, "employees", "report_url"]
    return _last(cells.select(*cols), ["corporation_id", "fiscal_year"],
                 [F.col("source_file"), F.col("row_no")])


def merge_financials(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Upsert parsed financial rows by (corporation, fiscal year).

    Stored rows sharing a key first collapse to the one with the smallest
    id.  A loaded key keeps its stored id and collection time; a new key
    gets a fresh id above every stored id and ``collected_at = as_of``.
    Fresh ids are unique but not dense: they come from
    ``monotonically_increasing_id`` over the batch sorted by key, so no
    task has to number the whole batch.
    """
    key = ["corporation_id", "fiscal_year"]
    collapsed = _first(stored, key, [F.col("id")])
    old = collapsed.select(*key, F.col("id").alias("_old_id"),
                           F.col("collected_at").alias("_old_collected"))
    max_id = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    b = batch.join(old, key, "left")
    new_keys = (b.where(F.col("_old_id").isNull()).select(*key).orderBy(*key)
                .withColumn("_seq", F.monotonically_increasing_id())
                .crossJoin(max_id)  # one global-aggregate row
                .select(*key, (F.col("_max_id") + 1 + F.col("_seq")).alias("_new_id")))
    b = b.join(new_keys, key, "left")
    loaded = b.select(
        F.coalesce("_old_id", "_new_id").alias("id"), *key, *_AMOUNTS, "employees", "report_url",
        F.when(F.col("_old_id").isNotNull(), F.col("_old_collected"))
         .otherwise(_ts(as_of)).alias("collected_at"),
        _ts(as_of).alias("updated_at"))
    return upsert_by_key(collapsed.select(*FINANCIAL_COLUMNS), loaded.select(*FINANCIAL_COLUMNS), key)


# ---------------------------------------------------------------- facilities

def clean_facility_csv_cells(rows: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Older facility files: cleaned cells (one row per input row)."""
    cell = clean_cell
    cid = blank_to_null("corporation_id")
    return rows.select(
        cell("facility_id").alias("facility_id"), "source_file", "row_no", *keep,
        cid.alias("corporation_id"),
        F.when(cell("facility_name") != "", cell("facility_name")).otherwise(cell("name")).alias("name"),
        F.when(cell("service_type") == "", F.lit(DEFAULT_SERVICE_TYPE))
         .otherwise(cell("service_type")).alias("service_type"),
        cell("service_detail").alias("service_detail"),
        parse_capacity("capacity").alias("capacity"),
        parse_date("opened_date").alias("opened_date"),
        strip_hyphens(cell("postal_code")).alias("postal_code"),
        cell("prefecture").alias("prefecture"), cell("city").alias("city"),
        cell("address").alias("address"), cell("management_type").alias("management_type"),
        F.when(cid.isNull(), F.lit("unmatched")).otherwise(F.lit("matched")).alias("match_status"),
        _ts(as_of).alias("updated_at"))


def first_in_file(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned facility rows reduced to the first row per site within each file."""
    cols = ["facility_id", "source_file", "row_no", *FACILITY_COLUMNS[1:], *keep]
    return _first(cells.select(*cols), ["source_file", "facility_id"], [F.col("row_no")])


def latest_per_facility(rows: DataFrame, first_in_file: bool) -> DataFrame:
    """One row per facility: later files win; within a file first or last row."""
    row_order = F.col("row_no") * (-1 if first_in_file else 1)
    return _last(rows, "facility_id", [F.col("source_file"), row_order])


def clean_registry_rows(accepted: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Registry release rows mapped onto the facility columns.

    The registry carries no opening date, detail, postal code or management
    type; those are NULL or ''.  The area code gives the prefecture.
    """
    cid = blank_to_null("corporation_id")
    return accepted.select(
        clean_cell("facility_id").alias("facility_id"), "source_file", "row_no", *keep,
        cid.alias("corporation_id"), clean_cell("facility_name").alias("name"),
        clean_cell("service_type").alias("service_type"),
        F.lit("").alias("service_detail"), parse_capacity("capacity").alias("capacity"),
        F.lit(None).cast("date").alias("opened_date"), F.lit("").alias("postal_code"),
        decode_prefecture("area_code").alias("prefecture"), clean_cell("city").alias("city"),
        clean_cell("address").alias("address"), F.lit("").alias("management_type"),
        F.when(cid.isNull(), F.lit("unmatched")).otherwise(F.lit("matched")).alias("match_status"),
        _ts(as_of).alias("updated_at"),
        clean_cell("corporation_name").alias("_corporation_name"))


def stub_corporations(rows: DataFrame, corporations: DataFrame, as_of,
                      name_col: str | None, blank_names: bool = False) -> DataFrame:
    """One stub per corporation id the rows name that is not stored yet.

    Built from the first row naming it (file, then line order), with that
    row's prefecture.  ``name_col`` None gives the stub an empty name;
    otherwise rows with a blank name there create a stub only with ``blank_names``.
    """
    named = rows.where(F.col("corporation_id").isNotNull())
    if name_col is None:
        named = named.withColumn("_stub_name", F.lit(""))
    else:
        named = (named if blank_names else named.where(F.col(name_col) != "")).withColumn(
            "_stub_name", F.col(name_col))
    first = _first(named.select("corporation_id", "source_file", "row_no", "_stub_name",
                                "prefecture"),
                   "corporation_id", [F.col("source_file"), F.col("row_no")])
    new = first.join(corporations.select("corporation_id"), "corporation_id", "left_anti")
    return new.select(
        "corporation_id", F.col("_stub_name").alias("name"), F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("postal_code"), "prefecture",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("date").alias("established_date"), _ts(as_of).alias("updated_at"))


def insert_rows(stored: DataFrame, batch: DataFrame, key: str, defaults: dict | None = None):
    """Bulk insert: (table with new keys added, outcome per batch key).

    Batch columns missing from the table's schema are ignored; absent ones
    take ``defaults`` (else NULL).  A key already stored is 'refused' and
    its stored row stays; a key repeated in the batch is inserted once
    (its first row by the batch's ``_order`` column when given).
    """
    defaults = defaults or {}
    cols = []
    for f in stored.schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    order = [F.col("_order")] if "_order" in batch.columns else [F.lit(0)]
    rows = batch.select(*cols, *(["_order"] if "_order" in batch.columns else []))
    rows = _first(rows.withColumn("_o", order[0]), key, [F.col("_o")]).drop("_o", "_order")
    flagged = rows.join(stored.select(key, F.lit(True).alias("_stored")), key, "left")
    inserted = flagged.where(F.col("_stored").isNull()).drop("_stored")
    outcome = flagged.select(key, F.when(F.col("_stored"), F.lit("refused"))
                             .otherwise(F.lit("inserted")).alias("outcome"))
    return stored.unionByName(inserted.select(*stored.columns)), outcome
