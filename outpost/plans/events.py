"""Unpacking event envelopes into typed rows per topic.

Envelopes are ``(message_id, topic, publisher, published_at, payload)`` with a
JSON payload in camelCase. Topics compare exactly; consumers subscribe to
both spellings in use (for example 'exam.passed' and 'Exam.Passed'), so each
event kind lists its spellings. A redelivered message id counts once (its
first copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.plans.reliability import first_copies

# Spellings of each event kind, as subscribed.
SPELLINGS = {
    "exam.passed": ["exam.passed", "Exam.Passed"],
    "craft.completed": ["craft.completed", "Craft.Completed"],
    "trade.completed": ["trade.completed", "Trade.Completed"],
    "zone.unlocked": ["zone.unlocked", "Zone.Unlocked"],
    "player.levelled-up": ["player.levelled-up", "Player.Levelled-up"],
    "resource.spent": ["resource.spent", "Resource.Spent"],
    "session.finished": ["session.finished", "Session.Finished"],
    "horde.cured": ["horde.cured", "Horde.Cured"],
}

PAYLOADS = {
    "exam.passed": "playerId string, examId int, category string, grade int",
    "craft.completed": "playerId string, recipeId string, item string",
    "trade.completed": "tradeId string, fromPlayerId string, toPlayerId string, items int",
    "zone.unlocked": "zoneId string, roomsAdded array<string>",
    "player.levelled-up": "playerId string, newLevel int, xp int",
    "resource.spent": "playerId string, idempotencyKey string, amounts map<string,int>",
    "session.finished": "sessionId string, zoneId string, players int",
    "horde.cured": "zombieId string, curedBy string, cost map<string,int>",
}


def unpack(envelopes: DataFrame, kind: str) -> DataFrame:
    """First copies of ``kind`` events with their payload fields as columns (``p.*``).

    A truncated or null payload gives null fields; it is kept so the caller
    decides whether to drop it.
    """
    picked = envelopes.where(F.col("topic").isin(*SPELLINGS[kind]))
    first = first_copies(picked)
    return first.select("message_id", "topic", "publisher", "published_at",
                        F.from_json("payload", PAYLOADS[kind]).alias("p")).select(
        "message_id", "topic", "publisher", "published_at", "p.*")
