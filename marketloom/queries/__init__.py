"""Ready-made queries: functions of a session and a folder of input tables that give a DataFrame.

They run the operators and jobs with default settings as of one fixed moment, ``common.RUN_TIME``,
so that their results are repeatable. Those that write do so in a new folder below the shared
checkpoint folder, and return what they wrote. For other settings, call the jobs themselves.
"""
