"""Row-by-row Python reference implementation of the import rules, used to validate the Spark jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from hashlib import md5

from flockroll.plans.sql import load_sql
from flockroll.schemas import ROSTER_FIELDS, TABLES
from flockroll.vocabulary import (
    ADDRESS_FIELDS,
    CONTACT_FIELDS,
    MOVEOUT_FLAG,
    TERMINAL_STATUSES,
)
from tests.builders import load_rows
from tests.comparing import run_sql

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def fingerprint(row: dict, household_name: str | None) -> str:
    values = [*(row[field] for field in ROSTER_FIELDS), household_name]
    serialized = (
        (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )
        for value in values
    )
    return md5("|".join(serialized).encode()).hexdigest()


class PlainImport:
    """Hold the three tables that an import modifies as lists of dicts. New row IDs are derived from their source."""

    def __init__(self, data_dir: str):
        self.members = [
            row | {"origin": row["id"], "inserted": ()}
            for row in load_rows(data_dir, "members")
        ]
        self.households = load_rows(data_dir, "households")
        self.changes = load_rows(data_dir, "member_contact_changes")
        self.arrivals = defaultdict(list)
        for row in load_rows(data_dir, "roster_exports"):
            self.arrivals[row["unit_id"], row["pull_ts"]].append(row["received_at"])
        self._records = defaultdict(list)
        for record in (
            run_sql(load_sql("roster_normalize"), data_dir)
            .sort_by("row_no")
            .to_pylist()
        ):
            self._records[record["unit_id"], record["pull_ts"]].append(record)

    def backfill(self) -> "PlainImport":
        for unit, pull_ts in sorted(self.arrivals):
            self._apply(unit, pull_ts)
        return self

    def sync(self) -> dict[tuple, str]:
        """Apply snapshots in arrival order, skipping stale ones, and return the outcome of each."""
        outcomes = {}
        for unit, pull_ts in sorted(
            self.arrivals, key=lambda snapshot: (max(self.arrivals[snapshot]), snapshot)
        ):
            is_stale = any(
                other_unit == unit and other_ts > pull_ts
                for other_unit, other_ts in outcomes
            )
            outcomes[unit, pull_ts] = "skipped" if is_stale else "applied"
            if not is_stale:
                self._apply(unit, pull_ts)
        return outcomes

    def described(self) -> list[dict]:
        households = {
            (household["unit_id"], household["id"]): household
            for household in self.households
        }
        member_columns = [
            "unit_id",
            "origin",
            "full_name",
            "original_full_name",
            "lcr_status",
            "is_non_member",
        ]
        member_columns += ["lcr_last_seen_at", "updated_at"]
        rows = []
        for member in self.members:
            household = households.get((member["unit_id"], member["household_id"]), {})
            rows.append(
                {name: member[name] for name in member_columns}
                | {
                    name: household.get(name)
                    for name in ("household_name", "activity_status")
                }
                | {"fingerprint": fingerprint(member, household.get("household_name"))}
            )
        return rows

    def _apply(self, unit: int, pull_ts: datetime) -> None:
        records = self._records[unit, pull_ts]
        members = [
            member
            for member in self.members
            if member["unit_id"] == unit and not member["is_non_member"]
        ]
        households = {
            household["id"]: household
            for household in self.households
            if household["unit_id"] == unit
        }
        matches = [
            (*self._match(record, members, households), record) for record in records
        ]
        self._rename(records, members, households)
        households_by_name = self._upsert(unit, pull_ts, records, households)

        for action in ("renamed", "changed", "new"):
            for _, member, record in (
                match for match in reversed(matches) if match[0] == action
            ):
                member = member or self._insert(record, members)
                member.update(
                    {field: record[field] for field in ROSTER_FIELDS},
                    updated_at=pull_ts,
                    lcr_last_seen_at=pull_ts,
                )
                member["original_full_name"] = record["full_name"]
                member["full_name"] = record["preferred_name"] or record["full_name"]
                member["household_id"] = households_by_name[record["household_name"]][
                    "id"
                ]
        for _, member, _ in matches:
            if member:
                member["lcr_last_seen_at"] = pull_ts
        self._close_changes(unit, pull_ts)
        for household in households_by_name.values():
            self._flag(household, members, pull_ts)

    @staticmethod
    def _match(
        record: dict, members: list[dict], households: dict
    ) -> tuple[str, dict | None]:
        def get_household_name(member: dict) -> str | None:
            return households.get(member["household_id"], {}).get("household_name")

        def get_latest_member(candidates) -> dict | None:
            return max(
                candidates,
                key=lambda member: (member["inserted"], member["id"]),
                default=None,
            )

        if member := get_latest_member(
            member for member in members if match_key(member) == record["full_name"]
        ):
            return (
                "unchanged"
                if fingerprint(member, get_household_name(member))
                == record["fingerprint"]
                else "changed"
            ), member
        fallback_key = record["preferred_name"], record["household_name"]
        member = get_latest_member(
            member
            for member in members
            if (member["preferred_name"], get_household_name(member)) == fallback_key
        )
        return "renamed" if member else "new", member

    @staticmethod
    def _rename(records: list[dict], members: list[dict], households: dict) -> None:
        proposed_renames = defaultdict(list)
        for name in {row["household_name"] for row in records} - {
            household["household_name"] for household in households.values()
        }:
            incoming_names = [
                record["full_name"]
                for record in records
                if record["household_name"] == name
            ]
            overlap_counts = Counter(
                m["household_id"]
                for full_name in incoming_names
                for m in members
                if match_key(m) == full_name
            )
            candidates = [
                (-n, households[id]["household_name"], id)
                for id, n in overlap_counts.items()
                if id in households
            ]
            if candidates and -2 * min(candidates)[0] >= len(incoming_names):
                proposed_renames[min(candidates)[2]].append((min(candidates)[0], name))
        for household_id, proposals in proposed_renames.items():
            households[household_id]["household_name"] = min(proposals)[1]

    def _upsert(
        self, unit: int, pull_ts: datetime, records: list[dict], households: dict
    ) -> dict:
        households_by_name = {
            household["household_name"]: household for household in households.values()
        }
        for record in reversed(records):
            name = record["household_name"]
            if name not in households_by_name:
                key_fields = {
                    "id": f"{unit}/{pull_ts}/{name}",
                    "unit_id": unit,
                    "household_name": name,
                }
                households_by_name[name] = (
                    dict.fromkeys(TABLES["households"])
                    | key_fields
                    | {"activity_status": "Unknown"}
                )
                self.households.append(households_by_name[name])
            households_by_name[name].update(
                {field: record[field] for field in ADDRESS_FIELDS}, updated_at=pull_ts
            )
        return households_by_name

    def _insert(self, record: dict, members: list[dict]) -> dict:
        origin = f"{(record['pull_ts'] - EPOCH) // timedelta(microseconds=1)}:{record['row_no']}"
        member = dict.fromkeys(TABLES["members"]) | {
            "id": f"{record['unit_id']}/{origin}",
            "unit_id": record["unit_id"],
            "origin": origin,
            "inserted": (record["pull_ts"], record["row_no"]),
            "lcr_status": "unknown",
            "is_non_member": False,
        }
        members.append(member)
        self.members.append(member)
        return member

    def _close_changes(self, unit: int, pull_ts: datetime) -> None:
        members = {
            member["id"]: member for member in self.members if member["unit_id"] == unit
        }
        for change in self.changes:
            member, field = members.get(change["member_id"]), change["field_name"]
            is_pending = (
                change["unit_id"] == unit
                and change["synced_to_lcr"] is False
                and field in CONTACT_FIELDS
            )
            if (
                is_pending
                and member
                and (member[field] or "") == (change["new_value"] or "")
            ):
                change.update(
                    synced_to_lcr=True, synced_at=pull_ts, synced_by="lcr-import"
                )

    @staticmethod
    def _flag(household: dict, members: list[dict], pull_ts: datetime) -> None:
        last_seen_times = [
            member["lcr_last_seen_at"]
            for member in members
            if member["household_id"] == household["id"]
            and member["lcr_status"] not in (None, *TERMINAL_STATUSES)
        ]
        any_recently_seen = any(
            seen_at and seen_at >= pull_ts - timedelta(hours=1)
            for seen_at in last_seen_times
        )
        status = household["activity_status"]
        prior_status = household["prior_activity_status"]
        if status == MOVEOUT_FLAG and any_recently_seen:
            restored_status = "Active" if prior_status is None else prior_status
            household.update(
                activity_status=restored_status,
                prior_activity_status=None,
                updated_at=pull_ts,
            )
        elif status != MOVEOUT_FLAG and last_seen_times and not any_recently_seen:
            saved_status = status if prior_status is None else prior_status
            household.update(
                activity_status=MOVEOUT_FLAG,
                prior_activity_status=saved_status,
                updated_at=pull_ts,
            )


def match_key(member: dict) -> str:
    return (
        member["full_name"]
        if member["original_full_name"] is None
        else member["original_full_name"]
    )
