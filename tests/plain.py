"""Expected report rows worked out in plain Python from the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _category_names(root: str) -> dict[int, list[tuple[int, str]]]:
    """``(category_id, name)`` of a film, once per link row."""
    names = {c["category_id"]: c["name"] for c in rows(root, "category")}
    of_film = defaultdict(list)
    for link in rows(root, "film_category"):
        if link["category_id"] in names:
            of_film[link["film_id"]].append((link["category_id"], names[link["category_id"]]))
    return of_film


def _films_of_rentals(root: str) -> dict[int, int]:
    copies = {i["inventory_id"]: i["film_id"] for i in rows(root, "inventory")}
    return {r["rental_id"]: copies[r["inventory_id"]] for r in rows(root, "rental") if r["inventory_id"] in copies}


def titles_with_category(root: str) -> list[tuple]:
    names = _category_names(root)
    return [(f["title"], name) for f in rows(root, "film") for _, name in names[f["film_id"]]]


def people_directory(root: str) -> list[tuple]:
    return list({(p["first_name"], p["last_name"], kind) for kind in ("actor", "staff") for p in rows(root, kind)})


def length_buckets(root: str) -> list[tuple]:
    def bucket(minutes):
        if minutes is None:
            return None
        return "short" if minutes < 60 else "medium" if minutes <= 120 else "long"

    return list(Counter(bucket(f["length"]) for f in rows(root, "film")).items())


def rank_in_category(root: str) -> list[tuple]:
    titles, names = {f["film_id"]: f["title"] for f in rows(root, "film")}, _category_names(root)
    counts = Counter()
    for film_id in _films_of_rentals(root).values():
        if film_id in titles:
            counts.update((category, film_id) for category in names[film_id])
    by_category = defaultdict(list)
    for (category, _), n in counts.items():
        by_category[category].append(n)
    return [(category[1], titles[film_id], n, 1 + sum(other > n for other in by_category[category]))
            for (category, film_id), n in counts.items()]


def category_revenue(root: str, payments: list[dict] | None = None) -> list[tuple]:
    names, films = _category_names(root), _films_of_rentals(root)
    amounts = defaultdict(list)
    for payment in rows(root, "payment") if payments is None else payments:
        for _, name in names.get(films.get(payment["rental_id"]), ()):
            amounts[name].append(payment["amount"])
    known = {name: [a for a in paid if a is not None] for name, paid in amounts.items()}
    return [(sum(paid, Decimal(0)) if paid else None, name) for name, paid in known.items()]


def category_revenue_once(root: str) -> list[tuple]:
    """``(category, revenue)`` with repeated deliveries of a payment counted once."""
    payments = list({p["payment_id"]: p for p in rows(root, "payment")}.values())
    return [(name, revenue) for revenue, name in category_revenue(root, payments)]


def top_category_revenue(root: str) -> list[tuple]:
    ranked = sorted(category_revenue(root), key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    return [(name, revenue) for revenue, name in ranked[:5]]


def most_rented_titles(root: str) -> list[tuple]:
    titles = {f["film_id"]: f["title"] for f in rows(root, "film")}
    counts = Counter(titles[film_id] for film_id in _films_of_rentals(root).values() if film_id in titles)
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]


REPORTS = {
    "titles_with_category": titles_with_category, "people_directory": people_directory,
    "length_buckets": length_buckets, "rank_in_category": rank_in_category,
    "category_revenue_snapshot": category_revenue, "top_category_revenue": top_category_revenue,
    "most_rented_titles": most_rented_titles,
}
