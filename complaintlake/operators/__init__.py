"""DataFrame-to-DataFrame operators: cleaning, warehouse, reports, exploration,
statistics, text, segmentation and escalation modelling."""
