from hypothesis import settings

# Disable deadlines: the first example includes import time, and Spark may be running concurrently.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
