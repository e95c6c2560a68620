"""Find pairs of officers with overlapping appointments at multiple companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.network import IS_LINK_INSOLVENT
from firmwatch.operators.skew import explode_salts_expr, salt_expr, salted_join
from firmwatch.session import checkpoint

# A board with at most this many appointments is cheap to self-join in full.
LARGE_BOARD_THRESHOLD = 64

# Target number of potentially overlapping appointments per salt bucket.
_APPOINTMENTS_PER_TASK = 5000

_OPEN_END_SENTINEL = 10**9
_PAIR_KEY = ["officer_a", "officer_b"]


def find_co_director_pairs(
    links: DataFrame, crowded_posts: int = LARGE_BOARD_THRESHOLD
) -> DataFrame:
    """Find officer pairs with overlapping appointments at two or more companies, and count the insolvent companies.

    A self-join on company is quadratic in board size, and a self-join on officer is quadratic in the officer's
    appointment count. Each appointment therefore uses the cheaper strategy (Chiba and Nishizeki, 1985). It is marked
    ``crowded`` if its board's appointment count exceeds both its officer's count and ``crowded_posts``. All other
    appointments are joined to their whole board, and only the resulting pairs are looked up on large boards. Crowded
    appointments are joined on two companies at once, so officers who share only one large board are never paired.
    The result is exact.
    """
    appointments = checkpoint(_prepare_appointments(links, crowded_posts))
    large_board_appointments = appointments.filter("crowded")
    direct_overlaps = checkpoint(
        _find_overlaps(appointments.filter("NOT crowded"), appointments)
    )
    all_overlaps = direct_overlaps.unionByName(
        _find_large_board_overlaps(direct_overlaps, large_board_appointments)
    ).unionByName(_find_large_board_pairs(large_board_appointments))
    return (
        all_overlaps.selectExpr(
            "least(one, other) AS officer_a",
            "greatest(one, other) AS officer_b",
            "company",
            "insolvent",
        )
        .distinct()
        .groupBy(_PAIR_KEY)
        .agg(
            F.expr("count(*) AS shared_companies"),
            F.expr("count_if(insolvent) AS shared_insolvent"),
        )
        .filter("shared_companies >= 2")
    )


def _prepare_appointments(links: DataFrame, crowded_posts: int) -> DataFrame:
    """Return distinct appointments whose company and officer both have more than one, with statistics for each.

    The range between a board's first and last start date is bucketed into ``periods`` of its average appointment
    duration, so that an appointment spans only a few buckets.
    """
    appointments = checkpoint(
        links.filter("linked_company_number IS NOT NULL")
        .selectExpr(
            "officer_id",
            "linked_company_number AS company",
            "unix_date(appointed_on) AS began",
            "unix_date(resigned_on) AS ended",
            f"{IS_LINK_INSOLVENT} AS shown_insolvent",
        )
        .distinct()
    )
    min_start_day = "coalesce(min(began), 0)"
    max_start_day = "coalesce(max(began), 0)"
    end_day_sum = f"coalesce(sum(ended), 0) + count_if(ended IS NULL) * {max_start_day}"
    start_day_sum = (
        f"coalesce(sum(began), 0) + count_if(began IS NULL) * {min_start_day}"
    )
    board_stats = appointments.groupBy("company").agg(
        F.expr("count(*) AS posts"),
        F.expr("bool_or(shown_insolvent) AS insolvent"),
        F.expr(f"{min_start_day} AS first_day"),
        F.expr(f"{max_start_day} AS last_day"),
        F.expr(
            f"greatest((({end_day_sum}) - ({start_day_sum})) div count(*), 1) AS period_days"
        ),
    )
    officer_counts = appointments.groupBy("officer_id").agg(
        F.expr("count(*) AS career")
    )
    with_officer_counts = checkpoint(
        salted_join(
            appointments,
            officer_counts.filter("career > 1"),
            "officer_id",
            "company, began, ended",
        )
    )
    return salted_join(
        with_officer_counts,
        board_stats.filter("posts > 1"),
        "company",
        "officer_id, began, ended",
    ).selectExpr(
        "officer_id",
        "career",
        "company",
        "posts",
        "insolvent",
        f"coalesce(began, -{_OPEN_END_SENTINEL}) AS began",
        f"coalesce(ended, {_OPEN_END_SENTINEL}) AS ended",
        "first_day",
        "period_days",
        "(last_day - first_day) div period_days + 1 AS periods",
        f"posts > greatest(career, {crowded_posts}) AS crowded",
    )


def _find_overlaps(probe_appointments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Find officers who overlap with ``probe_appointments`` on the same board.

    In each pair, ``one`` is the officer with fewer appointments.
    """
    num_salts = f"int(ceil(posts / {_APPOINTMENTS_PER_TASK}))"
    appointment_struct = "struct(career, officer_id, began, ended)"
    replicated = probe_appointments.selectExpr(
        "company",
        f"{explode_salts_expr(num_salts)} AS salt",
        f"{appointment_struct} AS visiting",
    )
    officer_salt = salt_expr("officer_id", num_salts)
    salted = appointments.selectExpr(
        "company",
        f"{officer_salt} AS salt",
        f"{appointment_struct} AS sitting",
        "insolvent",
    )
    return (
        replicated.hint("merge")
        .join(salted, ["company", "salt"])
        .filter(
            f"visiting.officer_id <> sitting.officer_id AND {_overlap_condition('visiting', 'sitting')}"
        )
        .selectExpr(
            "least(visiting, sitting).officer_id AS one",
            "greatest(visiting, sitting).officer_id AS other",
            "company",
            "insolvent",
        )
        .distinct()
    )


def _find_large_board_overlaps(
    direct_overlaps: DataFrame, large_board_appointments: DataFrame
) -> DataFrame:
    """Find large boards where already matched pairs also overlap, joining first on the officer with fewer appointments."""

    def select_appointments_as(officer_col: str) -> DataFrame:
        return large_board_appointments.selectExpr(
            f"officer_id AS {officer_col}",
            "company",
            f"struct(began, ended, insolvent) AS {officer_col}_post",
        )

    return (
        direct_overlaps.select("one", "other")
        .distinct()
        .join(select_appointments_as("one"), "one")
        .join(select_appointments_as("other"), ["other", "company"])
        .filter(_overlap_condition("one_post", "other_post"))
        .select("one", "other", "company", "one_post.insolvent")
    )


def _find_large_board_pairs(large_board_appointments: DataFrame) -> DataFrame:
    """Find officer pairs who overlap on two large boards, returning a row for each of the two companies.

    The range join is bucketed by the periods of whichever board has more of them, and matches appointments where one
    starts during the other.
    """
    appointments = large_board_appointments.selectExpr(
        "officer_id", "struct(*) AS post"
    )
    appointment_pairs = (
        appointments.toDF("officer_id", "timed")
        .join(appointments.toDF("officer_id", "second"), "officer_id")
        .filter("(timed.periods, timed.company) > (second.periods, second.company)")
    )

    def period_index_expr(day: str) -> str:
        return f"least(greatest(({day} - timed.first_day) div timed.period_days, 0), timed.periods - 1)"

    def add_join_keys(
        df: DataFrame, period_expr: str, salt: str, alias: str
    ) -> DataFrame:
        return df.withColumn("period", F.expr(period_expr)).selectExpr(
            "array(timed.company, second.company) AS companies",
            "period",
            f"{salt} AS salt",
            f"struct(officer_id, timed, second) AS {alias}",
        )

    num_salts = f"int(ceil(timed.posts / timed.periods / {_APPOINTMENTS_PER_TASK}))"
    spanned_periods = f"explode(sequence({period_index_expr('timed.began')}, {period_index_expr('greatest(timed.began, timed.ended)')}))"
    keyed_by_start = add_join_keys(
        appointment_pairs,
        period_index_expr("timed.began"),
        salt_expr("officer_id", num_salts),
        "arriving",
    )
    return (
        keyed_by_start.hint("merge")
        .join(
            add_join_keys(
                appointment_pairs,
                spanned_periods,
                explode_salts_expr(num_salts),
                "sitting",
            ),
            ["companies", "period", "salt"],
        )
        .filter(
            "(sitting.timed.began, sitting.officer_id) < (arriving.timed.began, arriving.officer_id)"
        )
        .filter("arriving.officer_id <> sitting.officer_id")
        .filter(
            f"{_overlap_condition('arriving.timed', 'sitting.timed')} AND {_overlap_condition('arriving.second', 'sitting.second')}"
        )
        .selectExpr(
            "arriving.officer_id AS one",
            "sitting.officer_id AS other",
            "explode(array(sitting.timed, sitting.second)) AS post",
        )
        .select("one", "other", "post.company", "post.insolvent")
    )


def _overlap_condition(left: str, right: str) -> str:
    return f"{left}.began <= {right}.ended AND {right}.began <= {left}.ended"
