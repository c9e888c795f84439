"""Build the whole company warehouse from one load of inputs.

The registry is parsed once.  Every table is written before another one is made from
it, and later tables read the written ones instead of working them out again.  Readers
see a build only when all of its tables exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import consolidate as K
from firmlake.operators import geo as G
from firmlake.operators import media as M
from firmlake.operators import ownership as O
from firmlake.operators import patents as PT
from firmlake.operators import postings as P
from firmlake.operators.regional import RegionalTables
from firmlake.plans import company_stats, extracts, geo, links, media, ownership, patents, postings, registry, vendors
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE
from firmlake.session import join_path
from firmlake.sources.tables import Build, PublishedTables, held_rows

INPUT_TABLES = ("registry_lines", "code_tables", "postings", "employer_profiles", "patents", "patent_exports", "court_docs",
                "copyrights", "taxpayer_notices", "vendor_listings", "name_lists", "gazetteer")

# Tables that a build reports beside those of the registry import.
REPORTED = (
    "patent_import", "relocate_patent_images", "stable_company_keys", "rekey_company_geodata", "geocode_companies", "geocode_backlog",
    "company_short_names", "company_tags", "contact_cards", "missing_taxpayer_links", "copyright_links", "court_document_links",
    "litigation_by_cause", "litigation_by_year", "patent_links", "patent_portfolio", "employer_profile_links", "posting_company_backfill",
    "refresh_postings_full", "hiring_trend", "shareholder_edges", "investment_graph", "investments_by_region", "ownership_shares",
    "ownership_chains", "related_counts", "vendor_directory", "vendor_categories", "regional_court_extract",
)

# Tables cut down to one region for a second store, with the column that names their company.
REGIONAL = {
    "ownership_shares": "company_id", "investment_graph": "src_id", "investments_by_region": "company_id", "related_counts": "company_id",
    "shareholder_edges": "company_id", "patent_portfolio": "company_id", "patent_links": "company_id", "refresh_postings_full": "company_id",
    "employer_profile_links": "company_id",
}


def registry_tables(inp: Inputs, build: Build) -> dict[str, DataFrame]:
    """Quarantine, the 31 imported tables, the companies that others link to and their stable keys."""
    build.write_json("quarantine", registry.rejected_lines(inp.lines, inp.regions))
    imported = RegionalTables(inp.spark, build.path("registry"))
    registry.import_regions(inp, imported, inp.stamped, None, join_path("warehouse", build.name))
    build.rows |= registry.imported_counts(imported)
    inp.companies = build.write("companies", inp.companies)
    build.write("stable_company_keys", registry.stable_keys(inp.companies))
    build.write("contact_cards", K.contact_cards(inp.known))
    return registry.warehouse_tables(inp.spark, imported)


def linked_records(inp: Inputs, build: Build) -> None:
    """Court documents, notices, copyrights, names and tags of companies.  Causes and dates ride along with the links."""
    cases = build.write("court_document_links", links._court_links(inp, keep=("id", "caseReason", "date")))
    build.write("litigation_by_cause", links.cases_by_cause(cases))
    build.write("litigation_by_year", links.cases_by_year(cases))
    build.write("missing_taxpayer_links", links.notices_of(inp))
    build.write("copyright_links", links.copyrights_of(inp))
    build.write("company_short_names", links.short_names_of(inp))
    build.write("company_tags", links.tags_of(inp))
    directory = build.write("vendor_directory", vendors._directory(inp))
    build.write("vendor_categories", vendors.categories_of(directory))


def patent_tables(inp: Inputs, build: Build) -> None:
    build.write("patent_import", M.import_patents(M.parse_exports(inp.table("patent_exports"))))
    build.write("relocate_patent_images", media.pictures_of(media.images_of(inp)))
    build.write("patent_portfolio", PT.portfolio(build.write("patent_links", patents._bridge(inp))))
    build.write("audit_patent_regions", geo.region_differences(inp))


def ownership_tables(inp: Inputs, build: Build) -> None:
    edges = build.write("shareholder_edges", ownership.edges_of(inp))
    graph = build.write("investment_graph", O.investment_graph(ownership.reported_of(inp), edges))
    build.write("investments_by_region", O.investments_by_region(graph, inp.stamped.select("line_id", "code"), inp.regions))
    build.write("ownership_chains", O.ownership_chains(edges))
    build.write("ownership_shares", ownership.shares_of(inp))


def posting_tables(inp: Inputs, build: Build) -> None:
    raw = inp.table("postings")
    build.write("employer_profile_links", links.employer_profile_rows(inp.table("employer_profiles"), inp.companies))
    build.write("resolved_postings", links.resolved_postings(raw, build.write("posting_company_backfill", links.unresolved_matches(inp))))
    refreshed = build.write("refresh_postings_full", postings.refresh_rows(inp, raw, postings.title_model(inp)))
    build.write("unmatched_salary_formats", postings.unmatched_of(raw))
    build.write("hiring_trend", P.hiring_trend(refreshed))


def geodata(inp: Inputs, build: Build) -> None:
    places = build.write("geocode_companies", geo._geocoded(inp))
    build.write("geocode_backlog", G.backlog(G.geocodable_companies(inp.parsed), inp.table("gazetteer")))
    build.write("rekey_company_geodata", G.rekey(places, build.read("stable_company_keys")))


def statistics_and_extracts(inp: Inputs, build: Build, region: str) -> None:
    """What needs all other tables: rows per company, and one region's rows for a second store."""
    build.write("related_counts", company_stats.count_related(inp, {
        "shuiwu": build.read("missing_taxpayer_links"),
        "investment": build.read("investment_graph").select(F.col("src_id").alias("company_id")),
        "zhuanli": build.read("patent_links"),
        "ruanzhu": build.read("copyright_links"),
        "zhaopin": build.read("refresh_postings_full"),
        "wenshu": build.read("court_document_links"),
    }))
    companies = build.write("region_companies", extracts.region_companies(inp, region))
    build.write("regional_court_extract", extracts.rows_of(companies, build.read("court_document_links"), "company_id").select("id").distinct())
    for name, column in REGIONAL.items():
        build.write(f"regional_patent_extract/{name}", extracts.rows_of(companies, build.read(name), column))


def warehouse_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, region: str = extracts.DEFAULT_REGION) -> DataFrame:
    """Build every table of the warehouse from one load and publish them together; returns rows per table.

    A failed step fails the build and leaves the published tables as they were.
    ``PublishedTables(spark, out_dir + "/warehouse").current().read(name)`` reads a published table.
    """
    inp = Inputs(spark, data_dir, out_dir, "warehouse_build")
    inp.regions = held_rows(inp.regions)
    published = PublishedTables(spark, inp.path("warehouse"))
    versions = {name: inp.version(name) for name in INPUT_TABLES}
    build = published.start()
    tables = registry_tables(inp, build)
    linked_records(inp, build)
    patent_tables(inp, build)
    ownership_tables(inp, build)
    posting_tables(inp, build)
    geodata(inp, build)
    statistics_and_extracts(inp, build, region)
    counts = registry.table_counts(spark, tables | {name: build.read(name) for name in REPORTED}, build.rows)
    return published.publish(build, counts, versions).select("table_name", "row_count")


# ---- reference SQL -------------------------------------------------------------------------

_ROWS_SQL = {
    "patent_import": "SELECT export_id FROM patent_exports",
    "relocate_patent_images": "SELECT DISTINCT shouquan_gonggaohao FROM (" + media.RELOCATE_PATENT_IMAGES_SQL + ")",
    "refresh_postings_full": "WITH " + COMPANIES_CTE + """
SELECT DISTINCT id FROM postings WHERE company_name IN (SELECT name FROM companies WHERE name IS NOT NULL)""",
    "vendor_directory": "WITH " + COMPANIES_CTE + """
SELECT c.company_id, v.companyTitle FROM companies c JOIN (SELECT DISTINCT companyTitle FROM vendor_listings) v ON v.companyTitle = c.name""",
} | {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in (registry, geo, links, company_stats, patents, postings, ownership, vendors, extracts)
    for name in REPORTED if hasattr(module, f"{name.upper()}_SQL")
}

WAREHOUSE_BUILD_SQL = "SELECT table_name, row_count FROM (" + registry.REGISTRY_IMPORT_SQL + ")" + "".join(
    f"\nUNION ALL\nSELECT '{name}', count(*) FROM ({_ROWS_SQL[name]})" for name in REPORTED)
