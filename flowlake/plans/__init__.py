"""The jobs: retail, unit activity, sensors, athletes, medal log and the lake.

Each module holds DataFrame transforms, the jobs that load tables from a
folder of Parquet tables and run them, and reference SQL used by the tests.
"""
