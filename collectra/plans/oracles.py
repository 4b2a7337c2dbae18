"""Reference SQL for the jobs, as an independent statement of what each returns.

Each ``sql/<job>.sql`` file is plain SQL over views named like the source
tables (``promise_feed``, ``payment_feed``, ...), written in a different
shape from the DataFrame code (correlated subqueries, EXISTS, windows) so one
mistake cannot pass both. A line ``-- include: <prelude> <scope>`` pulls in
a shared prelude of common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Yardstick for payment-increase credit in the shared candidate prelude.
PREVIOUS_AMOUNT = {
    "batch": ("(SELECT max(x.amount) FROM payments x WHERE x.matter_id = p.matter_id AND x.payment_ts < "
              "(SELECT max(q.ptp_ts) FROM promises q WHERE q.matter_id = p.matter_id))"),
    "promise": "(SELECT max(x.amount) FROM payments x WHERE x.matter_id = p.matter_id AND x.payment_ts < p.ptp_ts)",
}


# Ledger takeover test in the shared merge prelude.
TAKEOVER = {
    "always": ("w_user <> l_user OR w_score > l_score OR (w_credit AND w_score >= l_score) "
               "OR w_rule <> l_rule"),
    "if_better": "w_score > l_score OR (w_credit AND w_score >= l_score)",
}


# Which promises form the batch in the shared candidate prelude.
BATCH = {
    "all": "",
    "recent": "WHERE ptp_ts >= TIMESTAMP '2025-06-01 00:00:00'",
}


# Which payments count for first-payment flags in the shared commission prelude.
KNOWN = {
    "all": "true",
    "loaded": "CAST(q.loaded_ts AS DATE) <= CAST(o.payment_ts AS DATE)",
}


def _expand(prelude: str, args: list[str]) -> str:
    text = _read(prelude)
    if prelude == "_candidates":
        text = text.replace("__PREVIOUS__", PREVIOUS_AMOUNT[args[0] if args else "batch"])
        text = text.replace("__PROMISE_FILTER__", BATCH[args[1] if len(args) > 1 else "all"])
    if prelude == "_merge" and args:
        text = text.replace("__TAKEOVER__", TAKEOVER[args[0]])
    if prelude == "_commission" and args:
        text = text.replace("__FIRST__", args[0]).replace("__LAST__", args[1])
        text = text.replace("__KNOWN__", KNOWN[args[2] if len(args) > 2 else "all"])
    return text


def _read(name: str) -> str:
    return resources.files("collectra.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_for(name: str) -> str:
    """The reference SQL of job ``name`` with its includes expanded."""
    out = []
    for line in _read(name).splitlines():
        if line.startswith("-- include:"):
            prelude, *args = line.split(":", 1)[1].split()
            out.append(_expand(prelude, args))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    folder = resources.files("collectra.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
