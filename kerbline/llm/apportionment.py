"""Proportional seat apportionment using the Sainte-Lague method, for any number of parties and seats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import materialize, stores_result


@stores_result
def sainte_lague(parties: DataFrame) -> DataFrame:
    """Add a `quota` column with the number of seats allocated to each party in its house.

    Expects non-null `house` and `party`, positive `votes`, and the house's total `seats`. Each seat goes to the
    party with the highest quotient `votes / (2 * seats held + 1)`, with ties broken by the lowest `party`.

    Rounding changes the allocation of each of `n` parties by at most half a seat. A party's rounded share of
    `seats - n / 2` is therefore a lower bound, and its share of `seats + n / 2` an upper bound. Only the quotients
    between the bounds are generated and ranked: a few per party, regardless of the number of seats.
    """
    parties = materialize(parties)
    house_totals_df = parties.groupBy("house").agg(
        F.sum("votes").alias("all_votes"), count("*").alias("n")
    )
    bounds_df = materialize(
        skew_join(parties, house_totals_df, ["house"], left_id=["party"]).selectExpr(
            "*",
            "greatest(floor((seats - n / 2) * votes / all_votes), 0) AS sure",
            "floor((seats + n / 2) * votes / all_votes) + 1 AS most",
        )
    )
    candidates_df = bounds_df.selectExpr(
        "house", "party", "votes", "explode(sequence(sure, most - 1)) AS held"
    )
    candidates_df = candidates_df.selectExpr(
        "house", "party", "votes / (2 * held + 1) AS quotient"
    )
    ranked_df = add_row_numbers(
        candidates_df, ["house", desc("quotient"), "party"], "place"
    )

    remaining_seats_df = bounds_df.groupBy("house").agg(
        expr("max(seats) - sum(sure) AS open")
    )
    min_ranks_df = ranked_df.groupBy("house").agg(F.min("place").alias("first"))
    cutoffs_df = materialize(
        min_ranks_df.join(remaining_seats_df, "house").selectExpr(
            "house", "first + open AS cutoff"
        )
    )
    with_cutoffs_df = skew_join(ranked_df, cutoffs_df, ["house"], left_id=["place"])
    extra_seats_df = with_cutoffs_df.groupBy("house", "party").agg(
        expr("count_if(place < cutoff) AS won")
    )
    return bounds_df.join(extra_seats_df, ["house", "party"]).select(
        *parties.columns, expr("sure + won AS quota")
    )
