"""Reports over the rating history, the stored reviews and the captured pages."""
