"""DataFrame-to-DataFrame operators over a panel.

Each operator takes the panel, a `PanelSpec` naming its columns and, where it
has parameters, `Thresholds`.  Operators are lazy; nothing runs until an
action, so Catalyst sees each job as one plan.
"""
