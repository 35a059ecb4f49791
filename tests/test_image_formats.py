"""Compare photo decoding from binary columns with Spark's image data source, using synthetic images."""

import struct
import zlib

import numpy as np
import pytest

from millgauge.operators import photos
from millgauge.sources.tables import create_small_table
from tests.helpers import resize_nearest_neighbour, read_image

# At least as large as every test image, so that resizing samples every source pixel.
SIDE = 48


def make_image(height, width):
    y, x = np.indices((height, width))
    smooth = np.stack(
        [128 + 100 * np.sin(x / 5), 128 + 100 * np.cos(y / 7), 40 + (x + y) % 170],
        axis=2,
    )
    return (smooth + np.random.default_rng(6).integers(-12, 12, smooth.shape)).astype(
        np.uint8
    )


@pytest.fixture(scope="module")
def converted(spark):
    """Return a function that encodes RGB pixels with Java ImageIO, using the given file format and image type."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO

    def encode(pixels, image_format, image_type, progressive=False):
        height, width, _ = pixels.shape
        source_png = png_file(
            width,
            height,
            8,
            2,
            b"".join(b"\0" + scanline.tobytes() for scanline in pixels),
        )
        source = image_io.read(java.io.ByteArrayInputStream(source_png))
        output = java.io.ByteArrayOutputStream()
        target = java.awt.image.BufferedImage(
            width, height, getattr(java.awt.image.BufferedImage, image_type)
        )
        target.setRGB(
            0,
            0,
            width,
            height,
            source.getRGB(0, 0, width, height, None, 0, width),
            0,
            width,
        )
        if progressive:
            write_progressive(target, output)
        else:
            assert image_io.write(target, image_format, output)
        return bytes(output.toByteArray())

    def write_progressive(image, output):
        # The writer's class is not exported by its Java module, so call its methods by reflection on the public types.
        imageio_package = spark._jvm.javax.imageio
        gateway = spark.sparkContext._gateway

        def invoke_method(target, class_name, method_name, *args):
            methods = java.lang.Class.forName(class_name).getMethods()
            (method,) = (
                m
                for m in methods
                if (m.getName(), m.getParameterCount()) == (method_name, len(args))
            )
            java_args = gateway.new_array(java.lang.Object, len(args))
            for i, arg in enumerate(args):
                java_args[i] = arg
            return method.invoke(target, java_args)

        write_param = imageio_package.plugins.jpeg.JPEGImageWriteParam(None)
        stream = image_io.createImageOutputStream(output)
        write_param.setProgressiveMode(imageio_package.ImageWriteParam.MODE_DEFAULT)
        writer = invoke_method(
            image_io.getImageWritersByFormatName("jpeg"), "java.util.Iterator", "next"
        )
        invoke_method(writer, "javax.imageio.ImageWriter", "setOutput", stream)
        invoke_method(
            writer,
            "javax.imageio.ImageWriter",
            "write",
            None,
            imageio_package.IIOImage(image, None, None),
            write_param,
        )
        stream.close()

    return encode


@pytest.fixture
def java_pixels(spark, tmp_path):
    return lambda content: resize_nearest_neighbour(
        read_image(spark, tmp_path, content), SIDE
    )


@pytest.fixture
def decode_all(spark):
    """Return a function that decodes each file to (format, pixels), or to None if it is unreadable."""

    def decode_files(contents):
        files_df = create_small_table(
            spark, enumerate(contents), "id int, content binary"
        )
        decoded_rows = sorted(photos.decode_photos(files_df, ["id"], SIDE).collect())
        shape = (SIDE, SIDE, 3)
        return [
            row.format
            and (row.format, np.frombuffer(row.pixels, np.uint8).reshape(shape))
            for row in decoded_rows
        ]

    return decode_files


@pytest.fixture
def decode(decode_all):
    return lambda content: decode_all([content])[0]


def png_file(width, height, bit_depth, colour_type, scanlines, interlaced=0):
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
        )
    ]
    data = zlib.compress(scanlines)
    chunks += [b"IDAT" + data[:5], b"IDAT" + data[5:], b"IEND"]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def test_png_round_trip(spark, decode):
    image = make_image(21, 34)
    (content,) = photos.encode_png(
        create_small_table(spark, [(image.tobytes(),)], "rgb binary"), "rgb", width=34
    ).first()
    image_format, pixels = decode(content)
    assert (
        image_format == "png"
        and (pixels == resize_nearest_neighbour(image, SIDE)).all()
    )


@pytest.mark.parametrize("colour, channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
@pytest.mark.parametrize("filters", [3, 5])
def test_png_with_mixed_filters(decode, java_pixels, colour, channels, filters):
    scanlines = np.random.default_rng(7).integers(
        256, size=(19, 1 + 13 * channels), dtype=np.uint8
    )
    scanlines[:, 0] = np.arange(2, 21) % filters
    content = png_file(13, 19, 8, colour, scanlines.tobytes())
    assert (decode(content)[1] == java_pixels(content)).all()


def test_interlaced_png(decode, java_pixels):
    image = make_image(11, 3)
    passes = [
        image[::8, ::8],
        image[4::8, ::4],
        image[::4, 2::4],
        image[2::4, ::2],
        image[::2, 1::2],
        image[1::2],
    ]
    content = png_file(
        3,
        11,
        8,
        2,
        b"".join(
            b"\0" + scanline.tobytes() for subimage in passes for scanline in subimage
        ),
        interlaced=1,
    )
    image = resize_nearest_neighbour(image, SIDE)
    assert (decode(content)[1] == image).all() and (java_pixels(content) == image).all()


def test_png_with_2_and_16_bit_depths(decode):
    assert decode(png_file(3, 1, 2, 0, b"\0" + bytes([0b00_01_11_00])))[1][
        0, ::16, 0
    ].tolist() == [0, 85, 255]
    assert decode(png_file(2, 1, 16, 0, b"\0\x12\x34\xff\xff"))[1][
        0, ::24, 0
    ].tolist() == [0x12, 255]


@pytest.mark.parametrize(
    "image_type", ["TYPE_BYTE_INDEXED", "TYPE_4BYTE_ABGR", "TYPE_BYTE_GRAY"]
)
def test_png_from_java_encoder(decode, converted, java_pixels, image_type):
    content = converted(make_image(23, 37), "png", image_type)
    assert (decode(content)[1] == java_pixels(content)).all()


@pytest.mark.parametrize("image_type", ["TYPE_3BYTE_BGR", "TYPE_BYTE_GRAY"])
@pytest.mark.parametrize("size", [(32, 48), (45, 35), (1, 9)])
def test_jpeg_from_java_encoder(decode, converted, java_pixels, image_type, size):
    content = converted(make_image(*size), "jpeg", image_type)
    image_format, pixels = decode(content)
    errors = np.abs(pixels.astype(int) - java_pixels(content))
    assert image_format == "jpeg" and errors.max() <= 3 and errors.mean() < 0.6


def test_jpeg_with_restart_markers(decode, converted, java_pixels):
    block_jpeg = converted(make_image(8, 8), "jpeg", "TYPE_BYTE_GRAY")
    sof_offset = block_jpeg.index(b"\xff\xc0")
    sos_offset = block_jpeg.index(b"\xff\xda")
    header = (
        block_jpeg[: sof_offset + 7]
        + (16).to_bytes(2)
        + block_jpeg[sof_offset + 9 : sos_offset]
        + b"\xff\xdd\0\4\0\1"
    )
    content = (
        header + block_jpeg[sos_offset:-2] + b"\xff\xd0" + block_jpeg[sos_offset + 10 :]
    )
    assert np.abs(decode(content)[1].astype(int) - java_pixels(content)).max() <= 1


def test_progressive_jpeg(decode, converted, java_pixels):
    content = converted(make_image(40, 33), "jpeg", "TYPE_3BYTE_BGR", progressive=True)
    assert b"\xff\xc2" in content and (decode(content)[1] == java_pixels(content)).all()


@pytest.mark.parametrize("kind", ["png", "jpeg"])
def test_truncated_and_corrupted_files_do_not_raise(decode_all, converted, kind):
    content = converted(make_image(12, 20), kind, "TYPE_3BYTE_BGR")
    rng = np.random.default_rng(8)
    truncated = [
        None,
        content[:-60] + content[-2:],
        *(content[:length] for length in range(len(content))),
    ]
    assert not any(decode_all(truncated))
    corrupted = np.tile(np.frombuffer(content, np.uint8), (1500, 1))
    for file_bytes in corrupted:
        file_bytes[rng.integers(len(content), size=2)] = rng.integers(256, size=2)
    assert len(decode_all([file_bytes.tobytes() for file_bytes in corrupted])) == len(
        corrupted
    )
