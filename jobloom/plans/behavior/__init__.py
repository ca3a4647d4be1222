"""User behavior on the job board: conversion reports, log quality, sessions and event delivery."""
