"""Jobs: functions that write tables or files and return a DataFrame of what they wrote.

Each job owns its `output` directory and overwrites the results of earlier runs. If `output` is
omitted, the job writes to a new directory under the session's checkpoint directory.
"""
