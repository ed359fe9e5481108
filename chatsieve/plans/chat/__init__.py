"""Jobs for raw chat exports: loading, cleaning, word segmentation and screening."""
