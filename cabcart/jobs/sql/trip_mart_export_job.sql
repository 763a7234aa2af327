WITH trips AS ({{clean_yellow_trips}})
{{stacked_marts}}
