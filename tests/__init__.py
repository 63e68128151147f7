import os

# Set before NumPy loads: its threads would compete with the JVM's and slow small decompositions down.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
