"""Refresh jobs: several loads in a row, each on the tables that the one before wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.loads import FINANCIAL_COLUMNS
from careledger.plans.linkage import facility_linkage
from careledger.plans.loads import corporation_master_load, financials_load, log_skipped, registry_release_load
from careledger.plans.views import corporation_year_summary
from careledger.session import run_dir
from careledger.sources.archives import read_zipped_csv, registry_rows_from_archives
from careledger.sources.raw_files import has_files, read_csv_strings
from careledger.sources.tables import SCHEMAS, Tables, folders


def annual_accounts_refresh(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Load master files, then financial files, and take the corporation-year view over the result.

    Accounts of corporations that only the new master files know are accepted.
    The loads write below ``out_dir`` in ``master`` and ``accounts``.
    """
    out = (out_dir or run_dir(spark, "annual_accounts_refresh")).rstrip("/")
    master, accounts = f"{out}/master", f"{out}/accounts"
    corporation_master_load(spark, root, as_of, master)
    financials_load(spark, [master, *folders(root)], as_of, accounts)
    return corporation_year_summary(spark, [accounts, master, *folders(root)])


def accounts_folder_load(spark: SparkSession, root: str, master_files: str, financial_files: str, as_of=None,
                         out_dir: str | None = None) -> DataFrame:
    """Load a folder of corporation master CSV files, then one of financial CSV files.

    Columns bind by header name in any order, and the rules are those of
    :func:`corporation_master_load` and :func:`financials_load`, so accounts of
    corporations that only the new master files know are accepted.  A folder that
    is missing or has no CSV file changes nothing and logs 'skipped'.  The loads
    write below ``out_dir`` in ``master`` and ``accounts``.  Returns the
    financial rows after both.
    """
    out = (out_dir or run_dir(spark, "accounts_folder_load")).rstrip("/")
    tables = folders(root)
    for load, table, files, step in (
            (corporation_master_load, "corporation_rows", master_files, f"{out}/master"),
            (financials_load, "financial_rows", financial_files, f"{out}/accounts")):
        if has_files(spark, files):
            cells = [c for c in SCHEMAS[table].names if c not in ("source_file", "row_no")]
            load(spark, tables, as_of, step, read_csv_strings(spark, files, cells))
        else:
            log_skipped(Tables(spark, tables), step, load.__name__, as_of or dt.datetime.now(dt.timezone.utc))
        tables = [step, *tables]
    return Tables(spark, tables).corporation_financials.select(*FINANCIAL_COLUMNS)


def release_refresh(spark: SparkSession, root: str, archives: str, release: str | None = None, as_of=None,
                    out_dir: str | None = None) -> DataFrame:
    """Load one registry release from its ZIP archives, then link facilities still unmatched.

    Archives are named ``release_YYYYMM*.zip``; ``release`` defaults to the
    newest month among them, and no other archive is opened.  The steps write
    below ``out_dir`` in ``load`` and ``links``, the latter with the count of
    facilities that stay unmatched.  Returns the facilities after both.
    """
    out = (out_dir or run_dir(spark, "release_refresh")).rstrip("/")
    if release is None:
        paths = (spark.read.format("binaryFile").option("pathGlobFilter", "release_*.zip")
                 .option("recursiveFileLookup", True).load(archives).select("path"))
        release = paths.agg(F.max(F.regexp_extract("path", r"/release_([0-9]{6})[^/]*$", 1))).first()[0]
        if not release:
            raise FileNotFoundError(f"no release archive under {archives}")
    rows = registry_rows_from_archives(read_zipped_csv(spark, archives, f"release_{release}*.zip"))
    load, links = f"{out}/load", f"{out}/links"
    registry_release_load(spark, root, as_of, load, rows)
    facility_linkage(spark, [load, *folders(root)], as_of=as_of, out_dir=links)
    return Tables(spark, [links, load, *folders(root)]).facilities
