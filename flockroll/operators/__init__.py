"""DataFrame transformations. They are independent of table locations and never publish tables.

* Import pipeline, in step order: ``exports``, ``screening``, ``matching``, ``households``, ``merging``.
* App requests: ``additions``, ``edits``, ``calling_changes`` and ``users``, with shared helpers in ``requests``.
* Reports: ``directory``, ``clerk``, ``outreach``, ``calling_lists``, ``inboxes``, ``policies``, ``history``.
* Audits and repairs: ``constraints``, ``quality``, ``statuses``, ``duplicates``.
* Geospatial: ``geocoding``, ``pins``, ``clustering``.
* Suggestions for clerks: ``status_model`` and ``rename_model``, both built on ``logistic``.
* Shared utilities: ``tables``, ``sizes``, ``skew``, ``chains``, ``state_machine``.
"""
