"""A plain-Python reading of the feed rules, the brute-force check of the Spark parser."""

from __future__ import annotations

import datetime as dt
import json
import re

REQUIRED = ("timestamp", "hash", "text", "parent_hash", "parent_url", "root_parent_url")
AUTHOR = ("fid", "username", "follower_count", "following_count")
ORDER = {"pulse": 0, "rankr": 1, "signal": 2}


class Reject(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_body(body):
    """(status, records) of one response body."""
    if body is None:
        return "empty", []
    try:
        obj = json.loads(body, object_pairs_hook=_no_duplicates)
    except ValueError:
        return "bad_body", []
    if not isinstance(obj, dict):
        return "bad_body", []
    if "casts" not in obj:
        return "empty", []
    if not isinstance(obj["casts"], list):
        return "bad_casts", []
    return "usable", obj["casts"]


def _parse_time(text):
    if text is None:
        return None
    if not isinstance(text, str):
        raise Reject
    stripped = re.sub(r"(Z|z|[+-]\d{2}(:?\d{2})?)$", "", text)
    try:
        return dt.datetime.fromisoformat(stripped)
    except ValueError:
        raise Reject from None


def flatten(rec) -> dict:
    if not isinstance(rec, dict) or any(k not in rec for k in REQUIRED):
        raise Reject
    author = rec.get("author")
    if not isinstance(author, dict) or any(k not in author for k in AUTHOR):
        raise Reject
    country = None
    if "profile" in author:
        profile = author["profile"]
        if not isinstance(profile, dict):
            raise Reject
        if "location" in profile:
            location = profile["location"]
            if not isinstance(location, dict):
                raise Reject
            if "address" in location and location["address"] is not None:
                address = location["address"]
                if not isinstance(address, dict) or "country_code" not in address:
                    raise Reject
                country = address["country_code"]
    embed = dict(embed_url=None, embed_hash=None, embed_fid=None, embed_username=None, embed_text=None)
    if "embeds" in rec:
        embeds = rec["embeds"]
        if not isinstance(embeds, list):
            raise Reject
        if embeds:
            first = embeds[0]
            if first is None:
                raise Reject
            if isinstance(first, dict) and "url" in first:
                embed["embed_url"] = first["url"]
            elif isinstance(first, dict) and "cast" in first:
                cast = first["cast"]
                if not isinstance(cast, dict) or "hash" not in cast or "text" not in cast:
                    raise Reject
                quoted_author = cast.get("author")
                if not isinstance(quoted_author, dict) or "fid" not in quoted_author or "username" not in quoted_author:
                    raise Reject
                embed.update(
                    embed_hash=cast["hash"], embed_text=cast["text"],
                    embed_fid=quoted_author["fid"], embed_username=quoted_author["username"],
                )
    counts = dict(likes_count=0, recasts_count=0, replies_count=0)
    if "reactions" in rec:
        reactions = rec["reactions"]
        if not isinstance(reactions, dict) or "likes_count" not in reactions or "recasts_count" not in reactions:
            raise Reject
        counts.update(likes_count=reactions["likes_count"], recasts_count=reactions["recasts_count"])
    if "replies" in rec:
        replies = rec["replies"]
        if not isinstance(replies, dict) or "count" not in replies:
            raise Reject
        counts["replies_count"] = replies["count"]
    return dict(
        timestamp=_parse_time(rec["timestamp"]),
        hash=rec["hash"], fid=author["fid"], username=author["username"], text=rec["text"],
        parent_hash=rec["parent_hash"], parent_url=rec["parent_url"], root_parent_url=rec["root_parent_url"],
        profile_country=country, follower_count=author["follower_count"], following_count=author["following_count"],
        **embed, **counts,
    )


def flatten_all(responses):
    """(flat rows keyed by (response_id, pos), rejects as (response_id, pos, reason))."""
    rows, rejects = {}, set()
    for r in responses:
        status, records = parse_body(r["body"])
        if status in ("bad_body", "bad_casts"):
            rejects.add((r["response_id"], None, status))
        for pos, rec in enumerate(records):
            try:
                flat = flatten(rec)
            except Reject:
                rejects.add((r["response_id"], pos, "bad_record"))
                continue
            rows[(r["response_id"], pos)] = dict(
                response_id=r["response_id"], provider=r["provider"], pulled_at=r["pulled_at"], pos=pos, **flat
            )
    return rows, rejects


def ingest(responses, stored_hashes):
    """Rows inserted by applying hourly batches one after another with SQL NOT IN rules."""
    rows, _ = flatten_all(responses)
    batches = {}
    for row in rows.values():
        hour = row["pulled_at"].replace(minute=0, second=0, microsecond=0)
        batches.setdefault(hour, []).append(row)
    stored = list(stored_hashes)
    inserted = []
    for hour in sorted(batches):
        winners = {}
        for row in sorted(
            batches[hour], key=lambda x: (ORDER.get(x["provider"], -1), x["pulled_at"], x["response_id"], x["pos"])
        ):
            winners[row["hash"]] = row
        for h, row in winners.items():
            if any(s is None for s in stored):
                continue
            if h is None:
                if not stored:
                    inserted.append(row)
                continue
            if h not in stored:
                inserted.append(row)
        stored.extend(r["hash"] for r in inserted if r["hash"] not in stored or r["hash"] is None)
        stored = list(dict.fromkeys(stored)) if None not in stored else stored
    return inserted
