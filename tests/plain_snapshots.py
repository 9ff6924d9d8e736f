"""The saved queries' snapshots read with plain Python, to test the Spark jobs against."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def normal(name: str) -> str:
    return name.lower().replace(" ", "_")


def records_of(fetch: dict) -> list[dict] | None:
    """The records of a fetch by normal field name, or None if it isn't usable."""
    try:
        body = json.loads(fetch["body"]) if fetch["http_status"] == 200 and fetch["body"] is not None else None
    except ValueError:
        return None
    if isinstance(body, list):
        return [{normal(k): v for k, v in r.items()} for r in body if isinstance(r, dict)]
    data = body.get("data") if isinstance(body, dict) else None
    if isinstance(data, dict) and isinstance(data.get("cols"), list) and isinstance(data.get("rows"), list):
        names = [normal(c["display_name"]) for c in data["cols"]]
        return [dict(zip(names, row)) for row in data["rows"]]
    return None


def usable_fetches(responses: list[dict]) -> dict[int, list[tuple]]:
    """Per card, (fetched_at, fetch_id, records) of its usable fetches, oldest first."""
    found = {}
    for fetch in responses:
        records = records_of(fetch)
        if records is not None:
            found.setdefault(fetch["card_id"], []).append((fetch["fetched_at"], fetch["fetch_id"], records))
    return {card: sorted(fetches, key=lambda f: f[:2]) for card, fetches in found.items()}


def by_id(records: list[dict]) -> dict[str, dict]:
    return {str(r["id"]): r for r in records if r.get("id") is not None}


def changes(cards: list[dict], responses: list[dict]) -> set[tuple]:
    usable, found = usable_fetches(responses), set()
    for card in cards:
        last = usable.get(card["card_id"], [])[-2:]
        if not last:
            continue
        new, old = by_id(last[-1][2]), by_id(last[0][2]) if len(last) == 2 else {}
        for key in new.keys() | old.keys():
            a, b = new.get(key), old.get(key)
            fields = tuple(sorted(k for k in a.keys() | b.keys() if a.get(k) != b.get(k))) if a and b else ()
            change = "added" if b is None else "removed" if a is None else "changed"
            if change != "changed" or fields:
                found.add((card["card_id"], key, card["dataset"], change, fields))
    return found


def histories(cards: list[dict], responses: list[dict]) -> set[tuple]:
    usable, found = usable_fetches(responses), set()
    for card in cards:
        fetches = usable.get(card["card_id"], []) if card["dataset"] != "facilities" else []
        statuses = [{k: r.get("status") for k, r in by_id(f[2]).items()} for f in fetches]
        for key in set().union(*statuses):
            i = 0
            while i < len(fetches):
                begin = i
                i += 1
                if key not in statuses[begin]:
                    continue
                while i < len(fetches) and key in statuses[i] and statuses[i][key] == statuses[begin][key]:
                    i += 1
                ended = None if i == len(fetches) else "changed" if key in statuses[i] else "gone"
                found.add((card["card_id"], key, fetches[begin][1], card["dataset"], statuses[begin][key],
                           fetches[begin][0].replace(tzinfo=None), fetches[i][0].replace(tzinfo=None) if ended else None, ended))
    return found
