"""Reusable DataFrame operators; each takes column names so it fits any table.

  filters      date ranges, NULL-key and completeness filters, projections
  joins        size-checked broadcast joins, one-attribute lookups, store-preserving joins
  aggregates   grouped sums, roll-ups and bounded per-group smallest lists
  ranking      per-group numbering and limits, top/bottom-k, distributed exact positions
"""
