"""Data-quality rule packs, one per record module.

Each pack exposes ``FLAGS`` (its flag names in rule order) and ``findings(t, cfg)`` returning
``record_id, child_id, flag, owner_email, unit_label`` rows, one per fired rule; ``child_id`` is
null for record-level findings.
"""
