"""The six decision indicators and their dashboards.

Strategic: attractiveness and the gap between sales channels.
Tactical: weekly amplitude and monthly stability.
Operational: the daily sell signal and the harvest window.
"""
