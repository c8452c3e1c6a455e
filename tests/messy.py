"""Generate low-cardinality random tables with frequent nulls, ties, duplicate names and orphaned foreign keys.

All data is synthetic, including the deliberately malformed dates and JSON.
"""

import json
from datetime import date, timedelta
from random import Random
from uuid import UUID

from flockroll import vocabulary as words
from flockroll.operators.policies import ROW_POLICIES
from tests.builders import NOON, WEEK

UNITS = (1, 1, 1, 2, 3)
NAMES = [
    f"{family}, {given}"
    for family in ("O'Test", "Árvel", "𠮷田", "ｚed")
    for given in ("Pat", "pat", "Pam", "El")
]
HOUSEHOLD_NAMES = [
    f"{family} & co"
    for family in ("O'Test", "O''Test", "Árvel", "𠮷田", "ｚed", "a|b", 'The "Q"')
]
TEXTS = (None, "", " ", "x", "X", "a|b", 'two\nlines, "quoted" \\', "NULL")
DATES = (
    None,
    *(
        words.REPORT_DATE - timedelta(days)
        for days in (-3, 0, 1, 30, 31, 90, 91, 365, 366)
    ),
)
BIRTHDAYS = {
    None: (
        None,
        "",
        "31 Feb 2011",
        "7 March 2011",
        "3/7/11",
        "2011-03-07 00:00:00",
        " ",
    ),
    date(2011, 3, 7): (
        "7 Mar 2011",
        " 07  mAR\t2011\n",
        "2011-3-7",
        "2011-03-07",
        "3/7/2011",
    ),
    date(1990, 12, 31): ("31 dec 1990", "12/31/1990 "),
}
FLAGS = {
    None: (None, "", "y", "1", " "),
    True: ("Yes", " YES\t"),
    False: ("No", "no\n"),
}
SNAPSHOT_TIMES = [
    NOON + offset
    for offset in (
        timedelta(),
        timedelta(hours=1),
        timedelta(minutes=90),
        WEEK,
        2 * WEEK,
    )
]
LAST_SEEN_TIMES = (
    None,
    NOON - WEEK,
    NOON - timedelta(hours=1),
    NOON,
    SNAPSHOT_TIMES[-1] - timedelta(hours=1),
)
ROLES = (None, "visitor", "bishop", "bishop", "org_president", *words.ROLE_RANKS)
CALLINGS = (
    "Primary President",
    "Primary Lesson Leader",
    "Relief Society President",
    " Organist",
    "",
    None,
)
ORGANIZATIONS = ("Primary", "Primary", "Relief Society", "Young Women", None)
INTERVIEWERS = (None, "", "none", "bishopric", "Bishopric")
MALFORMED_PAYLOADS = (
    None,
    "",
    "[]",
    "null",
    '"text"',
    '{"full_name": "A"',
    '{"full_name": "A"} x',
    "{'full_name': 'A'}",
)
COORDINATES = (
    (10.0, 20.0),
    (10.0, 20.0),
    (-33.0, 179.997),
    (89.995, 5.0),
    (0.0, 0.0),
    (120.0, 10.0),
)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.tables: dict[str, list[dict]] = {}

    def pick(self, *values):
        return self.random.choice(values)

    def new_id(self) -> str:
        return str(UUID(int=self.random.getrandbits(128)))

    def link(self, table: str, unit: int, **wanted) -> str | None:
        """Return a foreign key, usually to a matching row in the unit but sometimes null, orphaned or cross-unit."""
        rows = self.tables[table]
        matching_rows = [
            row
            for row in rows
            if row.get("unit_id", unit) == unit and wanted.items() <= row.items()
        ]
        noisy_id = self.pick(
            None, self.new_id(), self.pick(*rows)["id"], self.pick(*rows)["id"]
        )
        return (
            self.pick(*matching_rows)["id"]
            if matching_rows and self.random.random() < 0.8
            else noisy_id
        )

    def links(self, table: str, unit: int) -> list | None:
        ids = [self.link(table, unit) for _ in range(self.pick(1, 2, 3))]
        return self.pick(None, [], ids, ids, ids + ids[:1])

    def moment(self):
        return NOON + timedelta(
            hours=self.pick(0, 0, 11, 13, 40), microseconds=self.pick(0, 0, 1)
        )

    def address(self) -> dict:
        return {
            "address": self.pick(
                "1 Elm Ave.", " 1  ELM\tave", "2 Oak St", "3 Äsh Rd", None, ""
            ),
            "city": self.pick("Sampleton", "Sampleton", "sampleton,", "."),
            "state": "ZZ",
            "zip": self.pick("01234", "01234", "98765"),
        }

    def coordinates(self) -> dict:
        latitude, longitude = self.pick(*COORDINATES)
        lat_offset, lon_offset = (
            self.pick(0, self.random.uniform(-0.01, 0.01)) for _ in range(2)
        )
        wrapped_lon = (longitude + lon_offset + 180) % 360 - 180
        return {
            "latitude": self.pick(None, *[latitude + lat_offset] * 5),
            "longitude": self.pick(None, *[wrapped_lon] * 8),
        }

    def add(self, table: str, count: int, make_row) -> None:
        units = [self.pick(*UNITS) for _ in range(count)]
        self.tables[table] = [
            {"id": self.new_id(), "unit_id": unit} | make_row(unit) for unit in units
        ]

    def household(self, unit: int, name: str) -> dict:
        statuses = (
            None,
            "",
            "Less-Active",
            "Active - Hold",
            *[words.MOVEOUT_FLAG] * 3,
            *words.HOUSEHOLD_STATUSES,
        )
        status_fields = {
            "activity_status": self.pick(*statuses),
            "prior_activity_status": self.pick(None, None, *statuses[:4]),
        }
        key_fields = {"id": self.new_id(), "unit_id": unit, "household_name": name}
        return key_fields | status_fields | self.address() | self.coordinates()

    def member(self, unit: int) -> dict:
        return {
            "household_id": self.pick(
                self.link("households", unit), self.link("households", unit), None
            ),
            "full_name": self.pick(*NAMES),
            "original_full_name": self.pick(None, "", *NAMES),
            "preferred_name": self.pick(None, "", "Pat", "El", NAMES[0]),
            "individual_email": self.pick(None, "", "pat@post.example"),
            "individual_phone": self.pick(None, "+1 555-0100"),
            "gender": self.pick("M", "F", None, "", "m"),
            "birth_date": self.pick(*BIRTHDAYS),
            "has_children": self.pick(*FLAGS),
            "callings": self.pick(
                None,
                "",
                "Organist",
                "Primary President , Organist,,Organist",
                "\tOrganist",
            ),
            "lcr_status": self.pick(
                None,
                "",
                "not_active_unknown",
                *["unknown", "active"] * 4,
                *words.MEMBER_STATUSES,
            ),
            "lcr_last_seen_at": self.pick(*LAST_SEEN_TIMES),
            "is_non_member": self.pick(False, False, None, True),
            "notes": self.pick(*TEXTS),
            **self.address(),
            **self.coordinates(),
        }

    def export_row(self, member: dict) -> dict:
        """Build an upstream export row for the member, often with modified fields."""
        household_names = {
            row["id"]: row["household_name"] for row in self.tables["households"]
        }
        copied_fields = ("preferred_name", "gender", "callings", *words.CONTACT_FIELDS)
        row = {name: member[name] for name in copied_fields} | {
            "full_name": member["original_full_name"] or member["full_name"],
            "household_name": household_names.get(member["household_id"], ""),
            "birth_date": self.pick(*BIRTHDAYS[member["birth_date"]]),
            "has_children": self.pick(*FLAGS[member["has_children"]]),
        }
        return row | self.pick(
            {},
            {},
            {"full_name": self.pick(None, "", " ", "New, Name", "Other, Name")},
            {
                "household_name": self.pick(*HOUSEHOLD_NAMES)
                + self.pick("", " Jr", " Sr")
            },
            {"individual_phone": self.pick(*TEXTS), "birthplace": self.pick(*TEXTS)},
            {
                flag: self.pick("yes", "No", None)
                for flag in ("is_single", "is_married", "is_widowed", "is_divorced")
            },
            self.pick({}, dict.fromkeys(row, "")),
        )

    def exports(self) -> list[dict]:
        rows = []
        for unit in (1, 2, 4):
            members = [
                row for row in self.tables["members"] if row["unit_id"] == min(unit, 3)
            ]
            for pull_ts in self.random.sample(SNAPSHOT_TIMES, self.pick(3, 4)):
                metadata = {
                    "unit_id": unit,
                    "pull_ts": pull_ts,
                    "received_at": pull_ts + self.pick(0, 0, 1) * WEEK,
                }
                sampled = [
                    self.export_row(row)
                    for row in members
                    if self.random.random() < 0.6
                ]
                snapshot_rows = self.pick(
                    sampled, sampled, sampled, sampled, sampled[:2], []
                ) + [{}]
                rows += [
                    metadata | {"row_no": 2 * index} | row
                    for index, row in enumerate(snapshot_rows)
                ]
        return rows + self.random.sample(rows, len(rows) // 10)

    def assignment(self, unit: int) -> dict:
        steps = (
            "approved",
            "extended",
            "accepted",
            "sustained",
            "set_apart",
            "interview",
            "released",
        )
        statuses = (
            "active",
            *["Active", "Active", "Sustained", "Approved", "Discussing"] * 2,
        )
        frequent_member_ids = [
            row["id"] for row in self.tables["members"] if row["unit_id"] == unit
        ][:2]
        return {
            "calling_id": self.pick(
                self.link("callings", unit), self.tables["callings"][0]["id"]
            ),
            "member_id": self.pick(self.link("members", unit), *frequent_member_ids),
            "household_id": self.link("households", unit),
            "status": self.pick(*statuses, *words.ASSIGNMENT_STATUSES),
            "notes": self.pick(*TEXTS),
            "proposed_notes": self.pick(*TEXTS),
            "approved_by": self.link("app_users", unit),
            "interview_assigned_to": self.link("app_users", unit),
            "interview_assigned_group": self.pick(
                None, None, "", "bishopric", "bishopric"
            ),
            "releasing_member_id": self.pick(None, *frequent_member_ids),
            "released_at": self.pick(None, self.moment()),
            "released_by": self.link("app_users", unit),
            "archived_at": self.pick(None, None, None, self.moment()),
            **{f"{step}_date": self.pick(*DATES) for step in steps},
        }

    def visit(self, unit: int) -> dict:
        return {
            "household_id": self.link("households", unit),
            "member_id": self.link("members", unit),
            "visit_title": self.pick(*TEXTS),
            "visit_date": self.pick(*DATES, *DATES[-3:] * 4),
            "visit_type": self.pick(None, "", *words.VISIT_TYPES),
            "follow_up_required": self.pick(*FLAGS),
            "sensitivity": self.pick(
                None, "", "ward_council", *words.SENSITIVITY_RANKS
            ),
            "private_to_bishop": self.pick(False, *FLAGS),
            "permission_level": self.pick(None, 0, 2, 3, 5, 9),
            "created_at": self.moment(),
            "attendee_ids": self.links("members", unit),
        }

    def task(self, unit: int) -> dict:
        return {
            "task_title": self.pick(*TEXTS),
            "household_id": self.link("households", unit),
            "member_id": self.link("members", unit),
            "visit_id": self.pick(None, self.link("visits", unit)),
            "assigned_to": self.link("app_users", unit),
            "assign_to_bishopric": self.pick(*FLAGS),
            "priority": self.pick(None, "low", *words.TASK_PRIORITIES),
            "status": self.pick(
                None, "", *words.OPEN_TASK_STATUSES, *words.TASK_STATUSES
            ),
            "due_date": self.pick(*DATES),
            "task_org": self.pick(*ORGANIZATIONS),
            "permission_level": self.pick(None, 0, 2, 3, 5, 9),
        }

    def contact_change(self, unit: int) -> dict:
        return {
            "member_id": self.link("members", unit),
            "field_name": self.pick(
                None,
                "notes",
                "individual_phone",
                "individual_phone",
                *words.CONTACT_FIELDS,
            ),
            "new_value": self.pick("+1 555-0100", "ZZ", *TEXTS),
            "changed_at": self.pick(None, self.moment()),
            "synced_to_lcr": self.pick(False, False, *FLAGS),
        }

    def user(self, _: int) -> dict:
        return {
            "created_at": self.pick(None, self.moment()),
            "role": self.pick(*ROLES),
            "full_name": self.pick(None, *NAMES),
            "org": self.pick(*ORGANIZATIONS),
            "can_interview": self.pick(*FLAGS),
        }

    def payload(self, unit: int) -> str | None:
        date_str = self.pick(*["2026-06-01"] * 6, "2026-02-30", "2026-6-1", "", None)
        text_fields = (
            "full_name",
            "preferred_name",
            "visit_title",
            "summary",
            "task_title",
            "calling_name",
            "organization",
        )
        values = {
            name: self.pick(*TEXTS, *NAMES) for name in text_fields
        } | self.address()
        values |= {
            "visit_date": date_str,
            "due_date": date_str,
            "attendee_ids": self.links("members", unit),
        }
        values |= {
            "visit_type": self.pick("email", *words.VISIT_TYPES),
            "priority": self.pick(None, "", "High", "x"),
        }
        valid_json = json.dumps(
            {
                name: value
                for name, value in values.items()
                if self.random.random() < 0.95
            }
        )
        return self.pick(
            valid_json,
            valid_json,
            f" {valid_json}\n",
            self.pick(
                *MALFORMED_PAYLOADS,
                f"[{valid_json}]",
                valid_json + valid_json,
                valid_json[:-1],
            ),
        )

    def request_details(self, request_type: str, unit: int) -> dict:
        assignment_request_values = {
            "move_calling": (
                None,
                *words.ASSIGNMENT_STATUSES,
                *words.CALLING_FLOW[1:6],
            ),
            "revert_calling": (None, "Active", "Proposed", "Proposed", "Discussing"),
            "propose_candidate": (self.link("members", unit),),
            "set_interviewer": (
                *INTERVIEWERS,
                self.new_id().upper(),
                self.new_id() + "\n",
            ),
            "set_apart": ("release", "release", "keep", None),
            "archive_calling": ("archive", "archive", "unarchive", "Archive", None),
            "open_replacement": TEXTS,
        }
        if request_type in assignment_request_values:
            target = {
                "target_table": "calling_assignments",
                "target_id": self.link("calling_assignments", unit),
            }
            return target | {
                "new_value": self.pick(*assignment_request_values[request_type])
            }
        table, field, values = self.pick(
            ("members", "lcr_status", (None, "Active", "active")),
            ("members", "notes", TEXTS),
            ("households", "activity_status", words.HOUSEHOLD_STATUSES[-2:]),
            ("households", self.pick("city", "household_name", None), TEXTS),
            ("tasks", "status", ("", "Completed")),
            ("member_contact_changes", "synced_to_lcr", ("true", "false")),
            ("profiles", "full_name", TEXTS),
        )
        delete_target = self.pick(
            "calling_assignments", "ministering_assignments", "visits"
        )
        target_table, lookup_table, field_name, new_values = {
            "edit_field": (
                table,
                table.replace("profiles", "app_users"),
                field,
                values,
            ),
            "edit_contact": (
                "members",
                "members",
                self.pick(None, "notes", "city", "city", "zip"),
                TEXTS,
            ),
            "add_friend": ("members", "households", None, (None,)),
            "add_record": (
                self.pick("visits", "tasks", "callings"),
                "households",
                None,
                (None,),
            ),
            "add_note": (
                self.pick("bishop_notes", "leadership_notes"),
                "members",
                None,
                TEXTS,
            ),
            "merge_member": ("members", "members", None, (self.link("members", unit),)),
            "promote_friend": (
                "households",
                "members",
                None,
                (None, "", "Fresh", HOUSEHOLD_NAMES[0]),
            ),
            "set_role": ("profiles", "app_users", None, ROLES),
            "delete_user": ("profiles", "app_users", None, (None,)),
            "remove_row": (delete_target, delete_target, None, (None,)),
            "other": (self.pick(*ROW_POLICIES), "app_users", None, (None,)),
        }[request_type]
        filters = (
            {"is_non_member": True, "household_id": None}
            if request_type == "promote_friend"
            else {}
        )
        target_id = self.link(lookup_table, unit, **filters)
        return {
            "target_table": target_table,
            "target_id": (
                self.pick(target_id, None)
                if lookup_table == "households"
                else target_id
            ),
            "field_name": field_name,
            "new_value": self.pick(*new_values),
        }

    def requests(self) -> list[dict]:
        types = """move_calling revert_calling propose_candidate set_interviewer set_apart archive_calling
            open_replacement edit_field edit_contact add_friend add_record add_note merge_member promote_friend
            set_role delete_user remove_row other""".split()
        types += ["move_calling"] * 8 + [
            "edit_contact",
            "edit_field",
            "add_record",
            "archive_calling",
        ] * 2
        rows = []
        for request_id in self.random.sample(range(2000), 2000):
            unit = self.pick(*UNITS)
            request_type = self.pick(*types)
            verbs_by_prefix = {
                "add": "insert",
                "open": "insert",
                "promote": "insert",
                "remove": "delete",
            }
            default_verb = verbs_by_prefix.get(request_type.split("_")[0], "update")
            row = {
                "request_id": request_id,
                "unit_id": unit,
                "request_type": request_type,
            }
            row |= {"requested_at": self.moment(), "received_at": self.moment()}
            row |= {
                "actor_id": self.pick(
                    self.link("app_users", unit),
                    self.link("app_users", unit, role="bishop"),
                )
            }
            row |= {
                "verb": self.pick(
                    *[default_verb] * 9, "insert", "update", "delete", "select"
                )
            }
            row |= {
                "candidate_ids": self.links("members", unit),
                "payload": self.payload(unit),
            }
            rows.append(row | self.request_details(request_type, unit))
        return rows + self.random.sample(rows, 200)

    def form(self, request_type: str, unit: int) -> dict:
        if request_type == "remove_row":
            table = self.pick(
                "ministering_assignments", "bishop_notes", "leadership_notes"
            )
            return {
                "target_table": table,
                "verb": "delete",
                "target_id": self.link(table, unit),
            }
        if request_type == "edit_friend":
            values = {
                name: self.pick(None, "", *NAMES[:3], *NAMES[:3])
                for name in ("full_name", "preferred_name")
            }
            values |= {
                "birth_date": self.pick("2011-03-07", "2011-03-07", "2011-3-7", ""),
                "lcr_status": "active",
            }
            values |= {
                "has_children": self.pick(True, False, None, "", "true"),
                "gender": self.pick("F", "", "f"),
            }
            values = {
                name: value
                for name, value in (values | self.address()).items()
                if self.random.random() < 0.2
            }
            values |= self.pick(
                {}, {"preferred_name": self.pick(None, "", "Pat", *NAMES[:2])}
            )
            row = {
                "target_table": "members",
                "target_id": self.link("members", unit, is_non_member=True),
            }
            return row | {
                "verb": "update",
                "payload": self.pick(
                    *[json.dumps(values)] * 9, self.pick(*MALFORMED_PAYLOADS)
                ),
            }
        values = {"visit_type": "Email", "visit_date": "2026-06-01"}
        values |= {name: self.pick(*TEXTS) for name in ("visit_title", "task_title")}
        values |= {
            "member_id": self.link("members", unit),
            "assigned_to": self.link("app_users", unit),
        }
        values |= {
            name: self.pick(*FLAGS)
            for name in ("follow_up_required", "assign_to_bishopric")
        }
        values |= {"sensitivity": self.pick(None, "secret", *words.SENSITIVITY_RANKS)}
        values |= {"permission_level": self.pick(None, 0, 1, 3, 5)}
        row = {
            "target_table": "visits" if request_type == "record_visit" else "tasks",
            "verb": "insert",
        }
        return row | {
            "target_id": self.link("households", unit),
            "payload": json.dumps(values),
        }

    def forms(self) -> list[dict]:
        rows = []
        for request_id in range(500):
            unit = self.pick(*UNITS)
            request_type = self.pick(
                "edit_friend",
                "edit_friend",
                "record_visit",
                "assign_task",
                "remove_row",
            )
            row = {
                "request_id": request_id,
                "unit_id": unit,
                "request_type": request_type,
            }
            row |= {"requested_at": self.moment(), "received_at": self.moment()}
            row |= {
                "actor_id": self.pick(
                    self.link("app_users", unit),
                    self.link("app_users", unit, role="bishop"),
                )
            }
            rows.append(row | self.form(request_type, unit))
        return rows + self.random.sample(rows, 50)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables for a few units. Unit 3 has no roster snapshots; unit 4 has only roster snapshots."""
    generator = _MessyDataGenerator(seed)
    generator.tables["callings"] = [
        {"id": generator.new_id(), "calling_name": name, "organization": organization}
        | {
            "max_holders": generator.pick(None, 0, 1, 5),
            "is_active": generator.pick(True, True, *FLAGS),
        }
        for name, organization in zip(CALLINGS * 2, ORGANIZATIONS * 2)
    ]
    generator.tables["households"] = [
        generator.household(unit, name)
        for unit in (1, 2, 3)
        for name in generator.random.sample(HOUSEHOLD_NAMES + NAMES, 14)
    ]
    generator.add("app_users", 30, generator.user)
    generator.add("members", 90, generator.member)
    generator.add("calling_assignments", 100, generator.assignment)
    generator.add("visits", 90, generator.visit)
    generator.add("tasks", 90, generator.task)
    generator.add("member_contact_changes", 150, generator.contact_change)
    generator.add(
        "ministering_assignments",
        120,
        lambda unit: {
            "minister_member_id": generator.link("members", unit),
            "household_id": generator.link("households", unit),
            "assignment_type": generator.pick("brothers", "sisters", "Sisters", None),
        },
    )
    generator.tables["gazetteer"] = [
        {"entry_id": -index} | generator.address() | generator.coordinates()
        for index in range(25)
    ]
    inputs = {
        "roster_exports": generator.exports(),
        "app_requests": generator.requests(),
    }
    for notes_table in ("bishop_notes", "leadership_notes"):
        generator.add(
            notes_table,
            30,
            lambda unit: {
                "member_id": generator.link("members", unit),
                "note": generator.pick(*TEXTS),
            },
        )
    return generator.tables | inputs | {"form_requests": generator.forms()}
