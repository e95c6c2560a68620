"""Company networks linked by shared officers, and entity resolution of officer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.graph.components import connected_components
from firmwatch.operators.network import IS_LINK_INSOLVENT
from firmwatch.operators.officers import IS_IDENTIFIED_HUMAN, get_known_appointments
from firmwatch.operators.skew import salted_join

# One-letter prefixes that prevent id collisions between node types.
OFFICER = "o"
COMPANY = "c"
PERSON_NUMBER = "p"
BIRTH_AND_NAME = "b"


def find_network_components(officers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked company with its network id (the lowest company number) and the network's size."""
    edges = get_known_appointments(officers, links).selectExpr(
        f"'{OFFICER}' || officer_id AS source",
        f"'{COMPANY}' || company_number AS target",
    )
    components = connected_components(edges)
    is_company = f"startswith(node, '{COMPANY}')"
    networks = components.groupBy("component").agg(
        F.expr(f"min(substring(node, 2)) FILTER (WHERE {is_company}) AS network_id"),
        F.expr(f"count_if({is_company}) AS network_companies"),
        F.expr(f"count_if(NOT {is_company}) AS network_officers"),
    )
    companies = _select_nodes_by_prefix(components, COMPANY, "company_number")
    return salted_join(
        companies, networks, "component", spread_by="company_number"
    ).drop("component")


def cluster_officer_identities(officers: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve each human officer id to a person, and count that person's insolvent companies across all ids.

    Ids match on person number, or on birth year and month plus the normalised name. Each id is linked to its
    match keys rather than to the other ids, so a common key does not cause a pairwise explosion.
    """
    normalised_name = r"nullif(regexp_replace(lower(officer_name), r'\P{L}+', ''), '')"
    match_keys = f"""array_compact(array(
        '{PERSON_NUMBER}' || nullif(person_number, ''),
        '{BIRTH_AND_NAME}' || dob_year || '/' || dob_month || '/' || {normalised_name}))"""
    edges = (
        officers.filter(IS_IDENTIFIED_HUMAN)
        .selectExpr(
            f"'{OFFICER}' || officer_id AS source",
            f"explode_outer({match_keys}) AS match_key",
        )
        .selectExpr("source", "coalesce(match_key, source) AS target")
    )
    officer_ids = _select_nodes_by_prefix(
        connected_components(edges), OFFICER, "officer_id"
    )
    people = officer_ids.groupBy("component").agg(
        F.expr("min(officer_id) AS person_id"), F.expr("count(*) AS person_ids")
    )
    insolvent_links = (
        links.filter(IS_LINK_INSOLVENT)
        .select("officer_id", "linked_company_number")
        .dropna()
        .distinct()
    )
    insolvency_counts = (
        salted_join(
            insolvent_links,
            officer_ids,
            "officer_id",
            spread_by="linked_company_number",
        )
        .groupBy("component")
        .agg(F.expr("count(DISTINCT linked_company_number) AS failures"))
    )
    return salted_join(
        officer_ids,
        people.join(insolvency_counts, "component", "left"),
        "component",
        spread_by="officer_id",
    ).selectExpr(
        "officer_id",
        "person_id",
        "person_ids",
        "coalesce(failures, 0) AS person_insolvent_companies",
    )


def _select_nodes_by_prefix(
    components: DataFrame, prefix: str, id_column: str
) -> DataFrame:
    return components.filter(f"startswith(node, '{prefix}')").selectExpr(
        f"substring(node, 2) AS {id_column}", "component"
    )
