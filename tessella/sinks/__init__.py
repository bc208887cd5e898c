"""File writers for rendered images and vector maps."""
