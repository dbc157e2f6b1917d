"""Repair of conversations whose turns are lost, doubled, cut off or given to the wrong role.

Sound conversations alternate between user and assistant, from a user's turn to
an assistant's, after at most one system turn.  The turns of each conversation
are aligned with alternating strings of every length worth trying, by the
Wagner-Fischer recurrence inside a band as wide as the cheapest repair found so
far allows.  The edits of the cheapest alignment repair the conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs; keeping or giving another role to a truncated turn costs one more.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Turns aligned at once; longer conversations are aligned part by part.
PART = 16
#: What may come next: anything, the user after the system, the assistant, the user or the end.
START, SYSTEM, ASKED, ANSWERED = range(4)


@lru_cache(100_000)
def grammar_string(before: int, after: int, length: int) -> str | None:
    """The only string of ``length`` role initials that leads from one state to the other, if any."""
    text, state = "", before
    if before == START and after != START and (length % 2 == 1) != (after == ASKED):
        text, state = "s", SYSTEM
    while len(text) < length:
        text += "a" if state == ASKED else "u"
        state = ANSWERED if state == ASKED else ASKED
    return text if state == after and len(text) == length else None


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits, of equally cheap ones the first in the alphabet, that give
    the turns the roles of ``target``, or None if they cost more than ``limit``.

    A turn is its role initial, in upper case if truncated, or ``-`` if it has to go.
    """
    n, m, far = len(turns), len(target), limit + 1
    # A path that is d letters ahead of the turns has inserted d, one that is behind has deleted them.
    ahead, behind = limit // INSERT, limit // DELETE
    rest = [[far] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0

    def edits(i: int, j: int) -> list:
        delete, insert = (DELETE + rest[i + 1][j], "D", i + 1, j), (INSERT + rest[i][j + 1], "I", i, j + 1)
        if i < n and j < m and turns[i] != "-":
            role, letter = turns[i].lower(), target[j]
            take = (KEEP if role == letter else REROLE) + (role != turns[i]) + rest[i + 1][j + 1]
            if letter != "s":
                return [delete, insert, (take, "K" if role == letter else "R", i + 1, j + 1)]
            return [delete, (take, "K", i + 1, j + 1)] if role == letter else [delete]
        return [delete, insert] if j < m and target[j] != "s" else [delete]

    for i in range(n, -1, -1):
        for j in range(min(m, i + ahead), max(0, i - behind) - 1, -1):
            if (i, j) != (n, m):
                rest[i][j] = min(edits(i, j))[0]
    if rest[0][0] > limit:
        return None
    audit, i, j = "", 0, 0
    while (i, j) != (n, m):
        letter, i, j = next((letter, a, b) for cost, letter, a, b in edits(i, j) if cost == rest[i][j])
        audit += letter
    return rest[0][0], audit


@lru_cache(100_000)
def repair_part(turns: str, before: int, after: int) -> tuple[int, str] | None:
    """The cheapest edits of the turns that lead from one state to the other."""
    n, best, limit = len(turns), None, 4
    while best is None and limit < 2 * (DELETE * n + INSERT * 3):  # deleting all turns and inserting the few that lead on costs less
        for gap in range(limit // INSERT + 1):
            for length in {n - gap, n + gap}:
                target = grammar_string(before, after, length) if length >= 0 else None
                found = None if target is None else align(turns, target, limit)
                if found and (best is None or found < best):
                    best, limit = found, found[0]
        limit *= 2
    return best


@lru_cache(100_000)
def repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation.

    Of two repairs of the same turns at the same cost, neither begins with the
    other, so that the best repair continues the best one up to each state.
    """
    best = {START: (0, "")}
    for first in range(0, len(turns), PART):
        last = first + PART >= len(turns)
        reached: dict[int, tuple[int, str]] = {}
        for before, (cost, audit) in best.items():
            for after in (START, ANSWERED) if last else (START, SYSTEM, ASKED, ANSWERED):
                found = repair_part(turns[first : first + PART], before, after)
                if found:
                    reached[after] = min(reached.get(after, (1 << 60, "")), (cost + found[0], audit + found[1]))
        best = reached
    return min(best[state] for state in (START, ANSWERED) if state in best)


AUDIT = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint", "cost": "bigint", "audit": "string"}
TURN = {"place": "bigint", "role": "string", "text": "string", "edit": "string"}
DIGEST = {"sha256": "string"}


def ddl(turns: DataFrame, columns: dict[str, str]) -> str:
    return ", ".join([f"conv_id {turns.schema['conv_id'].dataType.simpleString()}", *(f"{name} {kind}" for name, kind in columns.items())])


def columns(rows: list[tuple], kinds: dict[str, str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *(pa.int64() if kind == "bigint" else pa.string() for kind in kinds.values())]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], ["conv_id", *kinds])


def with_text(turns: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def turn_faults(turns: DataFrame) -> DataFrame:
    """Conversation turns (``conv_id``, ``turn``, ``role``, ``text``) with ``digest`` of the
    text, ``copy`` (its number among equal turns) and ``fault``, the first of blank,
    duplicate and truncated that applies."""
    end = F.right(F.rtrim("text", F.lit("\t\n\v\f\r ")), F.lit(1))
    rows = with_text(turns).select("conv_id", "turn", "role", "digest", end.alias("end"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = F.when(F.coalesce(F.col("end"), F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return rows.select("conv_id", "turn", "role", "digest", "copy", fault.alias("fault"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns``: ``gaps`` (turn numbers missing between the
    first and the last), the numbers of turns that are ``blank``, ``duplicate`` and
    ``truncated``, ``illegal`` (neighbours whose roles don't alternate), and
    ``cost`` and ``audit`` of its repair: a letter for each edit (keep, rerole,
    delete, insert).

    Turns count by number, null first, then by role and text.  A null text is
    blank, a null role fits nowhere, and turns without ``conv_id`` form a
    conversation of their own.  A task keeps one letter for each turn of the
    conversation that it reads, as many as the audit has.
    """

    def audit(batches):
        open_, letters = False, []

        def result():
            gaps = 0 if last is None else last - first + 1 - distinct
            return (now, gaps, *faults, illegal, *repair("".join(letters)))

        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
                if not open_ or conv_id != now:
                    if open_:
                        done.append(result())
                    open_, now, letters, faults, illegal = True, conv_id, [], [0, 0, 0], 0
                    first, last, distinct, before = turn, None, 0, None
                if before is not None and before + role not in ("su", "ua", "au"):
                    illegal += 1
                before = role
                if fault:
                    faults[("blank", "duplicate", "truncated").index(fault)] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if last is None else first, turn, distinct + 1
                letter = role if role in ("s", "u", "a") else "x"
                letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield columns(done, AUDIT, id_type)
        if open_:
            yield columns([result()], AUDIT, id_type)


    # All turns of a conversation are in one partition; Spark sorts them on disk if they are many.
    rows = turn_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "digest", "copy").select("conv_id", "turn", F.coalesce(F.left("role", F.lit(1)), F.lit(" ")).alias("initial"), "fault")
    return rows.mapInArrow(audit, ddl(turns, AUDIT))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audit_conversations`: ``conv_id``, ``place`` from
    0, ``role``, ``text`` (empty if inserted) and ``edit``.  Those of a conversation
    follow one another in one partition."""
    rows = with_text(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", F.coalesce("audit", F.lit("")).alias("audit"))

    def edit(batches):
        audit, done, id_type, now = "", [], None, None
        place = step = 0
        asked = False

        def put(role, text, letter):
            nonlocal place, asked
            done.append((now, place, role, text, letter))
            place, asked = place + 1, role.startswith("u")

        def insert():
            nonlocal step
            while audit[step : step + 1] == "I":
                step += 1
                put("assistant" if asked else "user", "", "I")

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if plan is not None:
                    insert()
                    now, audit, place, step, asked = conv_id, plan, 0, 0, False
                    continue
                insert()
                letter, step = audit[step], step + 1
                if letter != "D":
                    put(role if letter == "K" else "assistant" if asked else "user", text, letter)
            yield columns(done, TURN, id_type)
            done.clear()
        if id_type is not None:
            insert()
            yield columns(done, TURN, id_type)

    both = plans.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "role", "text", "audit").mapInArrow(edit, ddl(turns, TURN))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of conversations whose turns follow one another."""

    def digest(batches):
        open_, lines = False, hashlib.sha256()
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if not open_ or conv_id != now:
                    if open_:
                        done.append((now, lines.hexdigest()))
                    open_, now, lines = True, conv_id, hashlib.sha256()
                else:
                    lines.update(b"\n")
                lines.update(f"{role}:{text}".encode())
            yield columns(done, DIGEST, id_type)
        if open_:
            yield columns([(now, lines.hexdigest())], DIGEST, id_type)

    return turns.select("conv_id", "role", "text").mapInArrow(digest, ddl(turns, DIGEST))
