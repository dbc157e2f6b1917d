"""Tracking codes: the join key between CRM sends, web hits and legacy rows."""

from __future__ import annotations

from pyspark.sql import Column

from attribly.functions._sql import expr, ident, lit

UTM_SOURCE = "utm_source="
UTM_MEDIUM = "utm_medium="
UTM_CAMPAIGN = "utm_campaign="


def normalize_code(col: str) -> Column:
    """Web analytics spelling to join form: pipes become underscores, then all
    trailing underscores are removed.  Idempotent; case is kept."""
    return expr(f"trim(TRAILING '_' FROM replace({ident(col)}, '|', '_'))")


def legacy_join_code(col: str) -> Column:
    """Legacy tool codes are stored with pipes; joining replaces them by
    underscores but trims nothing."""
    return expr(f"replace({ident(col)}, '|', '_')")


def _utm_parts(u: str) -> dict[str, str]:
    src_start = f"(instr({u}, {lit(UTM_SOURCE)}) + {len(UTM_SOURCE)})"
    med_start = f"(instr({u}, {lit(UTM_MEDIUM)}) + {len(UTM_MEDIUM)})"
    camp_start = f"(instr({u}, {lit(UTM_CAMPAIGN)}) + {len(UTM_CAMPAIGN)})"
    return {
        "src_start": src_start,
        "src_len": f"(instr({u}, {lit('&' + UTM_MEDIUM)}) - {src_start})",
        "med_start": med_start,
        "med_len": f"(instr({u}, {lit('&' + UTM_CAMPAIGN)}) - {med_start})",
        "camp_start": camp_start,
    }


def utm_code(url: str, on_malformed: str = "error") -> Column:
    """Tracking code of a CRM landing URL, read by parameter positions.

    ``source_medium_campaign`` where the source runs from ``utm_source=`` to
    ``&utm_medium=``, the medium from ``utm_medium=`` to ``&utm_campaign=`` and
    the campaign from ``utm_campaign=`` to the end of the URL (later parameters
    included).  Pipes become underscores; nothing is decoded or trimmed.

    A URL whose medium or campaign is missing or out of order gives a negative
    length; by default that fails the job (``on_malformed='error'``), with
    ``on_malformed='null'`` it gives NULL.
    """
    u = ident(url)
    p = _utm_parts(u)
    code = (
        f"replace(concat(substr({u}, {p['src_start']}, {p['src_len']}), '_', "
        f"substr({u}, {p['med_start']}, {p['med_len']}), '_', "
        f"substr({u}, {p['camp_start']}, length({u}))), '|', '_')"
    )
    malformed = f"({p['src_len']} < 0 OR {p['med_len']} < 0)"
    if on_malformed == "null":
        bad = "CAST(NULL AS STRING)"
    elif on_malformed == "error":
        bad = f"raise_error(concat('malformed UTM parameters in url: ', {u}))"
    else:
        raise ValueError("on_malformed must be 'error' or 'null'")
    return expr(f"CASE WHEN {malformed} THEN {bad} ELSE {code} END")
