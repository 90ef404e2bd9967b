"""Anomaly scoring of clean orders relative to their product and customer peer groups."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns, build_struct
from orderlens.functions.money import total
from orderlens.operators.joins import join_groups, summarize_groups
from orderlens.operators.ranking import with_rank
from orderlens.quality.stored_rules import filter_passing_rows
from orderlens.repair.invalid import classify_price_error
from orderlens.workspace import materialize

_ID_COLUMNS = ("row_id", "order_id", "customer_id", "product")
_SIGNALS = ("price", "quantity", "discount")
_PEER_GROUP_COLUMNS = ("product", "customer_id")
# Pseudo-count that smooths each group's statistics towards the global ones, giving new customers
# and rare products a sensible baseline.
_PRIOR_ORDERS = 10


def drop_known_faults(
    clean_df: DataFrame, price_list_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Keep orders for listed products that are priced near the list price and pass every rule."""
    valid_price_df = clean_df.join(price_list_df, "product").filter(
        classify_price_error().isNull()
    )
    return filter_passing_rows(valid_price_df.select(*clean_df.columns), rules_df)


def order_anomaly_scores(clean_df: DataFrame, price_list_df: DataFrame) -> DataFrame:
    """Rank clean orders by descending anomaly score and report the main ``reason`` for each.

    Three signals are scored: price relative to list price, quantity and discount. Each is converted
    to a z-score against the product's other orders, then standardised again against the customer's
    other orders. This avoids flagging a wholesaler's bulk order or a product that is always
    discounted, but catches a consistent customer's change in behaviour even within the normal
    range. The score is the Euclidean norm of the three z-scores.
    """
    signals = {
        "price": F.log(F.try_divide(F.col("unit_price").cast("double"), "list_price")),
        "quantity": F.log("quantity"),
        "discount": F.col("discount").cast("double"),
    }
    joined_df = clean_df.join(price_list_df, "product", "left")
    for group_col in _PEER_GROUP_COLUMNS:
        # Round to whole thousandths so the sums are exact and scores do not depend on partitioning.
        scaled_signals = {
            name: F.rint(1000 * signal) for name, signal in signals.items()
        }
        orders_df = joined_df.select(*_ID_COLUMNS, *alias_columns(scaled_signals))
        if group_col == _PEER_GROUP_COLUMNS[0]:
            orders_df = materialize(orders_df)
        moments = {f"{name}_moments": _moments(name) for name in _SIGNALS}
        group_stats_df = materialize(
            summarize_groups(orders_df, [group_col], **moments)
        )
        global_stats = group_stats_df.agg(
            *[_sum_moments(name).alias(name) for name in moments]
        ).first()
        joined_df = join_groups(orders_df, group_stats_df, [group_col])
        signals = {
            name: _deviation(name, global_stats[f"{name}_moments"]) for name in _SIGNALS
        }

    deviations = {
        f"{name}_deviation": F.zeroifnull(F.abs(z)) for name, z in signals.items()
    }
    score = F.sqrt(sum(F.col(name) ** 2 for name in deviations))
    top_signal = F.greatest(
        *[
            build_struct(size=f"{name}_deviation", reason=F.lit(f"unusual_{name}"))
            for name in _SIGNALS
        ]
    )
    # Derive score and reason from the deviations after ranking to avoid shuffling and storing them.
    ranked_df = with_rank(
        joined_df.select(*_ID_COLUMNS, *alias_columns(deviations)),
        [score.desc(), "row_id"],
    )
    result_cols = {"anomaly_score": score, "reason": top_signal["reason"]}
    return ranked_df.select(
        *_ID_COLUMNS, *deviations, *alias_columns(result_cols), "rank"
    )


def _moments(signal_col: str) -> Column:
    value = F.col(signal_col)
    return build_struct(
        n=F.count(value), sum=total(value), squares=total(value * value)
    )


def _sum_moments(moments_col: str) -> Column:
    return build_struct(
        **{field: total(F.col(moments_col)[field]) for field in ("n", "sum", "squares")}
    )


def _deviation(signal_col: str, global_stats: Row) -> Column:
    """Return the signal's smoothed leave-one-out z-score within its peer group."""
    value = F.col(signal_col)
    group_stats = F.col(f"{signal_col}_moments")
    prior_weight = _PRIOR_ORDERS / max(global_stats.n, 1)
    effective_n = group_stats["n"] - 1 + _PRIOR_ORDERS
    mean = (group_stats["sum"] - value + prior_weight * global_stats.sum) / effective_n
    mean_square = (
        group_stats["squares"] - value * value + prior_weight * global_stats.squares
    ) / effective_n
    return (value - mean) / F.sqrt(F.greatest(mean_square - mean * mean, F.lit(1.0)))
