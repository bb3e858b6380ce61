"""Football season analytics on Spark.

From the raw season tables of a club (teams, players, matches, call-ups, match
events, minutes, training sessions and attendance) the package computes match
results, player and team statistics, season figures, chart series and the
relation between training and the next match's result. Every report is a lazy
DataFrame built from Spark's own functions.
"""
