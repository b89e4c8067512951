"""End-to-end batch jobs: read an input folder, compute, write an output folder."""
