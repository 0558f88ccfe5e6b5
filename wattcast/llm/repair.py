"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with a system turn; after it, user and assistant turns alternate, from a
user turn to an assistant turn. Turns can be kept, given another role, deleted, or inserted without
text, each at a cost. The cheapest edits are found by depth-first branch and bound over short codes,
one letter per turn, so texts are never gathered for the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.common import map_arrow, written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Which role may follow in each state of a conversation, and the state that it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
COMPLETE = (START, AFTER_ASSISTANT)
#: ASCII white space, as a pattern and as characters to trim.
VISIBLE, SPACES = r"[^\x20\x09-\x0D]", " \t\n\x0b\f\r"
EDITS = "array<struct<pos:int,edit:string,role:string>>"


def options(code: str, state: int) -> list[tuple[str, str, int, int, int]]:
    """Edits of one turn, or insertions before it: ``(letter, role, cost, turns used, next state)``.

    A turn's code is its role's initial; upper case marks a text that is cut off, ``-`` a turn that must
    go, ``?`` and ``!`` a role without a place (whole and cut off), and empty the end of the conversation.
    """
    found = []
    if code:
        found.append((DELETE, "", DELETE_COST, 1, state))
    found += [(INSERT, role, INSERT_COST, 0, to) for role, to in FOLLOWS[state].items() if role in ROLES]
    if code and code != "-":
        more = TRUNCATED_COST if code == "!" or code.isupper() else 0
        found += [(KEEP, "", more, 1, to) for role, to in FOLLOWS[state].items() if role == code.lower()]
        found += [(REROLE, role, REROLE_COST + more, 1, to) for role, to in FOLLOWS[state].items() if role in ROLES]
    return found


def least_costs(codes: str) -> list[list[int]]:
    """A lower bound for every suffix and state: what completing the conversation from there costs."""
    bounds = [[0 if state in COMPLETE else INSERT_COST * (1 if state == AFTER_USER else 2) for state in range(4)]]
    for code in reversed(codes):
        after = bounds[-1]
        row = [min(cost + after[to] for _, _, cost, used, to in options(code, state) if used) for state in range(4)]
        for _ in range(2):
            row = [min([row[state]] + [cost + row[to] for _, _, cost, used, to in options(code, state) if not used])
                   for state in range(4)]
        bounds.append(row)
    return bounds[::-1]


def cheapest_edits(codes: str) -> tuple[int, list[tuple[str, str]]]:
    """The least cost of repairing a conversation, and the edits ``(letter, new role)`` in order.

    Among equally cheap repairs, the one whose letters come first in ASCII order is taken. The search
    goes depth first over an explicit stack. A prefix is given up if its cost and the suffix's bound exceed
    the incumbent, if its letters can no longer win a tie, or if an earlier prefix reached the same node as
    cheaply: siblings are visited in ASCII order, so an equal cost means later letters.
    """
    bounds, end = least_costs(codes), len(codes)
    dominance: dict[tuple[int, int], int] = {}
    incumbent: tuple[int, tuple | None] | None = None
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, path = stack.pop()
        least = cost + bounds[at][state]
        if incumbent is not None and least >= incumbent[0] or dominance.get((at, state), least + 1) <= cost:
            continue
        dominance[at, state] = cost
        if at == end and state in COMPLETE:
            incumbent = cost, path
            continue
        branches = [(cost + price + bounds[at + used][to], letter, role, cost + price, at + used, to)
                    for letter, role, price, used, to in options(codes[at:at + 1], state)]
        stack += [(there, to, total, (path, letter, role))
                  for _, letter, role, total, there, to in sorted(branches, reverse=True)]
    cost, path = incumbent
    edits = []
    while path is not None:
        path, letter, role = path
        edits.append((letter, role))
    return cost, edits[::-1]


def faults(turns: DataFrame) -> DataFrame:
    """The turns ``(conv_id, turn, role, text)`` in order, with ``pos``, ``fault`` and ``illegal``.

    ``fault`` is the first that holds of ``blank`` (no visible character), ``duplicate`` (an earlier turn
    has the same role and text) and ``truncated`` (the last visible character ends no sentence), or
    null. ``illegal`` marks a turn whose role can't follow the one before.
    """
    order = ["turn", "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(conversation), initial)
    placed = turns.select("conv_id", *order, F.row_number().over(conversation).alias("pos"),
                          F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    first = F.min("pos").over(Window.partitionBy("conv_id", "role", "text"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(first < F.col("pos"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.withColumn("fault", fault)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations: a report for each, and the repaired turns.

    The report has ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (numbers of turns), ``cost`` and ``audit``, one letter per edit
    in order. The turns have ``conv_id``, ``place``, ``role`` and ``text``. Null roles and texts count as
    one space; rows without ``turn`` come first; equal turn numbers are ordered by role, then text. A
    conversation of which nothing is worth keeping has no repaired turns. Rows without ``conv_id`` are left
    out, extra columns ignored.
    """
    marked = written(faults(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))), "turns")
    initial = F.substring("role", 1, 1)
    cut = F.col("fault") == "truncated"
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(initial.isin("s", "u", "a"), F.when(cut, F.upper(initial)).otherwise(initial))
            .when(cut, "!").otherwise("?"))
    coded = F.transform(F.sort_array(F.collect_list(F.struct("pos", code.alias("code")))), lambda one: one.code)

    def number(condition) -> object:
        return F.count(F.when(condition, 1))

    reports = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        number(F.col("illegal")).alias("illegal"), F.array_join(coded, "").alias("codes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits, edits = [], [], []
            for codes in batch.column("codes").to_pylist():
                cost, path = cheapest_edits(codes)
                costs.append(cost)
                audits.append("".join(letter for letter, _ in path))
                at, steps = 0, []
                for letter, role in path:
                    at += letter != INSERT
                    steps.append({"pos": None if letter == INSERT else at, "edit": letter, "role": ROLES.get(role)})
                edits.append(steps)
            kind = pa.list_(pa.struct([("pos", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
            yield pa.record_batch([*batch.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                                   pa.array(edits, kind)], [*batch.schema.names, "cost", "audit", "edits"])

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, codes string"
    found = written(map_arrow(reports, search, f"{schema}, cost long, audit string, edits {EDITS}"), "repairs")
    steps = (found.select("conv_id", F.posexplode("edits").alias("place", "step"))
             .select("conv_id", "place", "step.*").where(F.col("edit") != DELETE).withColumnRenamed("role", "new_role"))
    kept = steps.join(marked.select("conv_id", "pos", "role", "text"), ["conv_id", "pos"], "left")
    repaired = kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("codes", "edits"), repaired
