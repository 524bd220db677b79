"""Model-fitting jobs for prediction, segmentation, score adjustment and theme extraction."""
