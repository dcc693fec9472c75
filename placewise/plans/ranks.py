"""Rankings within groups. Ties receive the average rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from placewise.functions.aggregates import exact_mean, exact_ratio
from placewise.functions.missing import finite_or_null
from placewise.functions.scalars import explode_records, name_at
from placewise.operators.groups import Groups, per_group
from placewise.operators.missing import drop_incomplete
from placewise.players.cleaning import trusted
from placewise.players.match_features import COMPARED_MEASURES, team_max, team_mean
from placewise.players.matches import apply_per_match, rank_teams_on_damage
from placewise.schema import TEAM_KEYS
from placewise.sources.tables import read_table, read_training_players


def kill_rank_in_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every training row by kills within its match."""
    players = read_training_players(spark, data_dir).select(
        "player_id", "match_id", "kills"
    )
    return apply_per_match(
        players, lambda df, matches: matches.rank(df, "kills", "kill_rank")
    )


def team_damage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each match by mean damage, after cleaning."""

    def rank_teams(players: DataFrame, matches: Groups) -> DataFrame:
        return rank_teams_on_damage(trusted(players, matches), matches)

    return apply_per_match(read_training_players(spark, data_dir), rank_teams)


def team_stat_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean and maximum of 19 measures and rank them within the match."""

    def rank_teams(players: DataFrame, matches: Groups) -> DataFrame:
        teams = matches.subgroups(
            players,
            team_size=count("*"),
            **{f"{measure}_mean": team_mean(measure) for measure in COMPARED_MEASURES},
            **{f"{measure}_max": team_max(measure) for measure in COMPARED_MEASURES},
        )
        per_measure = explode_records(
            {
                "position": position,
                "team_mean": col(f"{m}_mean"),
                "team_max": col(f"{m}_max"),
            }
            for position, m in enumerate(COMPARED_MEASURES)
        )
        team_stats = teams.select(*TEAM_KEYS, "team_size", per_measure)
        for value_col, rank_col in (
            ("team_mean", "mean_place"),
            ("team_max", "max_place"),
        ):
            team_stats = matches.rank(
                team_stats, value_col, rank_col, "team_size", by=["position"]
            )
        feature = name_at("position", COMPARED_MEASURES).alias("feature")
        return team_stats.select(
            *TEAM_KEYS,
            feature,
            "team_size",
            "team_mean",
            "team_max",
            "mean_place",
            "max_place",
        )

    players = read_training_players(spark, data_dir).select(
        *TEAM_KEYS, *COMPARED_MEASURES
    )
    return apply_per_match(players, rank_teams, fan_out=len(COMPARED_MEASURES))


def team_relative_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by their players' mean damage share, headshot rate, revives and team kills."""

    def rank_teams(players: DataFrame, matches: Groups) -> DataFrame:
        size_squared = F.pow(count("*"), 2)
        teams = matches.subgroups(
            drop_incomplete(players),
            team_size=count("*"),
            damage_mean=team_mean("damage_dealt"),
            damage=F.sum("damage_dealt"),
            headshot_rate=exact_mean(
                zeroifnull(exact_ratio(col("headshot_kills"), "kills"))
            ),
            revives_per=F.sum("revives") / size_squared,
            team_kills_per=F.sum("team_kills") / size_squared,
        )
        teams = matches.attach(teams, match_damage=F.sum("damage")).withColumn(
            "damage_share", zeroifnull(try_divide("damage_mean", "match_damage"))
        )
        ratios = ("damage_share", "headshot_rate", "revives_per", "team_kills_per")
        team_means = teams.select(
            *TEAM_KEYS,
            "team_size",
            explode_records(
                {"feature": ratio, "team_mean": col(ratio)} for ratio in ratios
            ),
        )
        ranked = matches.rank(
            team_means, "team_mean", "mean_place", "team_size", by=["feature"]
        )
        return ranked.drop("team_size")

    return apply_per_match(read_training_players(spark, data_dir), rank_teams)


def order_ranks_in_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's orders by mean and maximum line price, weighted by line count."""
    price = finite_or_null(col("l_extendedprice"))
    orders = (
        read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey").dropna()
    )
    line_stats = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            count("*").alias("line_count"),
            exact_mean(price).alias("price_mean"),
            F.max(price).alias("price_max"),
            F.sum(price).alias("spent"),
            count(price).alias("priced"),
        )
    )

    def rank_orders(df: DataFrame, customers: Groups) -> DataFrame:
        df = customers.attach(df, all_spent=F.sum("spent"), all_priced=F.sum("priced"))
        for statistic in ("price_mean", "price_max"):
            df = customers.rank(
                df, statistic, f"{statistic}_place", weight="line_count"
            )
        return df

    customer_mean = try_divide("all_spent", "all_priced")
    ranked = per_group(
        orders.join(line_stats, "o_orderkey"), "o_custkey", rank_orders, sized_by=orders
    )
    return ranked.select(
        *orders.columns,
        "line_count",
        "price_mean",
        "price_max",
        try_divide("price_mean", customer_mean).alias("price_per_mean"),
        "price_mean_place",
        "price_max_place",
    )
